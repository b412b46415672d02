-- Distinct country texts among each passenger's origins and destinations.
WITH v AS (
  SELECT passengerId, "from" AS c FROM flight_log UNION ALL SELECT passengerId, "to" FROM flight_log
)
SELECT passengerId, CAST(count(DISTINCT c) AS BIGINT) AS countries
FROM v WHERE passengerId IS NOT NULL AND c IS NOT NULL GROUP BY 1
