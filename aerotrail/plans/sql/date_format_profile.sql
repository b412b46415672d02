-- Rows per date form.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
)
SELECT CASE WHEN date IS NULL THEN 'null'
            WHEN day IS NULL THEN 'malformed'
            WHEN day(day) = CAST(substr(date, 9, 2) AS INTEGER) THEN 'valid'
            ELSE 'past_month_end' END AS date_class,
       CAST(count(*) AS BIGINT) AS rows
FROM dayed GROUP BY 1
