-- The ten routes with the most distinct flights (ties: smaller texts first).
SELECT "from", "to",
       CAST(count(DISTINCT (flightId, date)) FILTER (WHERE flightId IS NOT NULL AND date IS NOT NULL) AS BIGINT) AS flights
FROM flight_log WHERE "from" IS NOT NULL AND "to" IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
