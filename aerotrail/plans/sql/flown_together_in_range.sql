-- Pairs sharing more than three joined rows on flight numbers within 2022.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
r AS (SELECT * FROM dayed WHERE passengerId IS NOT NULL AND flightId IS NOT NULL
        AND day BETWEEN DATE '2022-01-01' AND DATE '2022-12-31')
SELECT a.passengerId AS Passenger_1_ID, b.passengerId AS Passenger_2_ID,
       CAST(count(*) AS BIGINT) AS Number_of_Flights_Together,
       strftime(min(a.day), '%Y-%m-%d') AS "From", strftime(max(a.day), '%Y-%m-%d') AS "To"
FROM r a JOIN r b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
GROUP BY 1, 2 HAVING count(*) > 3
ORDER BY 4, 5, 1, 2
