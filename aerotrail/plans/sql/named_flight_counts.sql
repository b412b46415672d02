-- Every flying passenger's count with each of its name rows.
WITH counts AS (
  SELECT passengerId, count(flightId) AS flights FROM flight_log
  WHERE passengerId IS NOT NULL GROUP BY passengerId
)
SELECT c.passengerId, CAST(c.flights AS BIGINT) AS flights, p.firstName, p.lastName
FROM counts c LEFT JOIN passengers p ON p.passengerId = c.passengerId
