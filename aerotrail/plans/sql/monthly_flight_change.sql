-- Flights per calendar month over the whole span, with the change from the month before.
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
monthly AS (SELECT date_trunc('month', day) AS m, count(*) AS flights FROM flights GROUP BY 1),
calendar AS (
  SELECT CAST(d AS DATE) AS m
  FROM (SELECT min(m) AS lo, max(m) AS hi FROM monthly), generate_series(lo, hi, INTERVAL 1 MONTH) AS g(d)
),
filled AS (
  SELECT c.m, CAST(coalesce(x.flights, 0) AS BIGINT) AS flights
  FROM calendar c LEFT JOIN monthly x ON CAST(x.m AS DATE) = c.m
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, flights,
       lag(flights) OVER (ORDER BY m) AS prev_flights,
       flights - lag(flights) OVER (ORDER BY m) AS change
FROM filled
