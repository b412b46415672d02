-- Visits to UK (exact text) per calendar month, with distinct passengers.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
v AS (
  SELECT passengerId, day, "from" AS country FROM dayed WHERE day IS NOT NULL
  UNION ALL
  SELECT passengerId, day, "to" FROM dayed WHERE day IS NOT NULL
)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT passengerId) AS BIGINT) AS passengers
FROM v WHERE country = 'UK' GROUP BY 1, 2
