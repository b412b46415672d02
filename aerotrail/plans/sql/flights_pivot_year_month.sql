-- A year-by-month grid of distinct flights.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
flights AS (
  SELECT DISTINCT flightId, date, day FROM dayed WHERE flightId IS NOT NULL AND day IS NOT NULL
)
SELECT CAST(year(day) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE month(day) = 1) AS BIGINT) AS m01,
       CAST(count(*) FILTER (WHERE month(day) = 2) AS BIGINT) AS m02,
       CAST(count(*) FILTER (WHERE month(day) = 3) AS BIGINT) AS m03,
       CAST(count(*) FILTER (WHERE month(day) = 4) AS BIGINT) AS m04,
       CAST(count(*) FILTER (WHERE month(day) = 5) AS BIGINT) AS m05,
       CAST(count(*) FILTER (WHERE month(day) = 6) AS BIGINT) AS m06,
       CAST(count(*) FILTER (WHERE month(day) = 7) AS BIGINT) AS m07,
       CAST(count(*) FILTER (WHERE month(day) = 8) AS BIGINT) AS m08,
       CAST(count(*) FILTER (WHERE month(day) = 9) AS BIGINT) AS m09,
       CAST(count(*) FILTER (WHERE month(day) = 10) AS BIGINT) AS m10,
       CAST(count(*) FILTER (WHERE month(day) = 11) AS BIGINT) AS m11,
       CAST(count(*) FILTER (WHERE month(day) = 12) AS BIGINT) AS m12
FROM flights GROUP BY 1
