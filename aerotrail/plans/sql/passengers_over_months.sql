-- Distinct passengers in every range of months that begins and ends in a month with flights.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
flown AS (
  SELECT DISTINCT passengerId, CAST(date_trunc('month', day) AS DATE) AS month
  FROM dayed WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND day IS NOT NULL
),
months AS (SELECT DISTINCT month FROM flown)
SELECT a.month AS first_month, b.month AS last_month, CAST(count(DISTINCT f.passengerId) AS BIGINT) AS passengers
FROM months a JOIN months b ON a.month <= b.month JOIN flown f ON f.month BETWEEN a.month AND b.month
GROUP BY 1, 2
