-- Passengers by the month they first flew in and the months after it in which they flew.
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
cohorts AS (SELECT passengerId, min(month) AS cohort FROM flown GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS everyone FROM cohorts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
       CAST(count(*) AS BIGINT) AS passengers, count(*) / any_value(everyone) AS share
FROM flown JOIN cohorts USING (passengerId) JOIN sizes USING (cohort)
GROUP BY 1, 2
