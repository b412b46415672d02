-- Departures, arrivals and distinct passengers per country text.
WITH v AS (
  SELECT passengerId, 1 AS dep, 0 AS arr, "from" AS country FROM flight_log
  UNION ALL
  SELECT passengerId, 0, 1, "to" FROM flight_log
)
SELECT country, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(count(DISTINCT passengerId) AS BIGINT) AS passengers
FROM v WHERE country IS NOT NULL GROUP BY 1
