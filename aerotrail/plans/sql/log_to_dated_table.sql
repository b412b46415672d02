-- Usable records with a real date column, year and month.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
)
SELECT DISTINCT seq, passengerId, flightId, "from", "to", day, received_at,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month
FROM dayed WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND day IS NOT NULL
