-- Gap between each flying day of a passenger and the one before.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
days AS (
  SELECT DISTINCT passengerId, day FROM dayed
  WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND day IS NOT NULL
),
lagged AS (
  SELECT passengerId, day, lag(day) OVER (PARTITION BY passengerId ORDER BY day) AS prev_day FROM days
)
SELECT passengerId, day, prev_day, CAST(day - prev_day AS INTEGER) AS gap_days
FROM lagged WHERE prev_day IS NOT NULL
