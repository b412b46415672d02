-- Pairs sharing a flight number on any dates, with the first passenger's day span.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
r AS (SELECT * FROM dayed WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND day IS NOT NULL)
SELECT a.passengerId AS passenger_1, b.passengerId AS passenger_2, a.flightId,
       CAST(count(*) AS BIGINT) AS joined, min(a.day) AS first_day, max(a.day) AS last_day
FROM r a JOIN r b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
GROUP BY 1, 2, 3
