-- Flights per day over every day of the span, with a trailing seven-day mean.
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
),
daily AS (SELECT day, count(*) AS flights FROM flights GROUP BY day),
calendar AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM daily), generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT c.day,
       CAST(coalesce(d.flights, 0) AS BIGINT) AS flights,
       CAST((SELECT coalesce(sum(x.flights), 0) FROM daily x WHERE x.day BETWEEN c.day - 6 AND c.day) AS DOUBLE) / 7.0 AS avg_7d
FROM calendar c LEFT JOIN daily d ON d.day = c.day
