-- Records received per UTC day, late ones and ones without a usable date.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
r AS (SELECT DISTINCT seq, day, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day FROM dayed)
SELECT arrival_day, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE day IS NOT NULL AND arrival_day - day > 7) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS no_day
FROM r GROUP BY 1
