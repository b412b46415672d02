-- Every passenger's flight count with its dense rank.
WITH counts AS (
  SELECT passengerId, count(flightId) AS flights FROM flight_log
  WHERE passengerId IS NOT NULL GROUP BY passengerId
)
SELECT passengerId, CAST(flights AS BIGINT) AS flights,
       CAST(dense_rank() OVER (ORDER BY flights DESC) AS BIGINT) AS rank
FROM counts
