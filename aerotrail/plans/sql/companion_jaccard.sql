-- Shared distinct flights over the flights either passenger took, for pairs sharing two or more.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
pf AS (
  SELECT DISTINCT flightId, day, passengerId FROM dayed
  WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND day IS NOT NULL
),
shared AS (
  SELECT a.passengerId AS passenger_1, b.passengerId AS passenger_2, count(*) AS shared,
         min(a.day) AS first_day, max(a.day) AS last_day
  FROM pf a JOIN pf b ON a.flightId = b.flightId AND a.day = b.day AND a.passengerId < b.passengerId
  GROUP BY 1, 2
),
n AS (SELECT passengerId, count(*) AS flights FROM pf GROUP BY 1)
SELECT s.passenger_1, s.passenger_2, CAST(s.shared AS BIGINT) AS shared,
       CAST(n1.flights + n2.flights - s.shared AS BIGINT) AS "union",
       s.shared / (n1.flights + n2.flights - s.shared) AS jaccard
FROM shared s JOIN n n1 ON n1.passengerId = s.passenger_1 JOIN n n2 ON n2.passengerId = s.passenger_2
WHERE s.shared >= 2
