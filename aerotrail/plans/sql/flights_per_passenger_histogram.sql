-- How many passengers have each flight-row count.
WITH counts AS (
  SELECT passengerId, count(flightId) AS flights FROM flight_log
  WHERE passengerId IS NOT NULL GROUP BY passengerId
)
SELECT CAST(flights AS BIGINT) AS flights, CAST(count(*) AS BIGINT) AS passengers FROM counts GROUP BY 1
