-- Per year, pairs with more than three joined row pairs on the same flight and date.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
r AS (SELECT * FROM dayed WHERE day IS NOT NULL)
SELECT CAST(year(a.day) AS INTEGER) AS year, a.passengerId AS passenger_1, b.passengerId AS passenger_2,
       CAST(count(*) AS BIGINT) AS together
FROM r a JOIN r b ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
GROUP BY 1, 2, 3 HAVING count(*) > 3
