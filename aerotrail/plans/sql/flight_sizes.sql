-- Rows, passengers, nameless rows and joined row pairs per flight and date.
WITH f AS (
  SELECT flightId, date, count(*) AS rows, count(DISTINCT passengerId) AS passengers,
         count(*) FILTER (WHERE passengerId IS NULL) AS null_passengers
  FROM flight_log WHERE flightId IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT a.flightId, a.date, count(*) AS pair_rows
  FROM flight_log a JOIN flight_log b
    ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
  GROUP BY 1, 2
)
SELECT f.flightId, f.date, CAST(f.rows AS BIGINT) AS rows, CAST(f.passengers AS BIGINT) AS passengers,
       CAST(f.null_passengers AS BIGINT) AS null_passengers, CAST(coalesce(p.pair_rows, 0) AS BIGINT) AS pair_rows
FROM f LEFT JOIN p ON p.flightId = f.flightId AND p.date = f.date
