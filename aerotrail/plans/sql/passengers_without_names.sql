-- Flying passengers without a passenger-table row.
SELECT f.passengerId, CAST(count(*) AS BIGINT) AS rows FROM flight_log f
WHERE f.passengerId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passengerId = f.passengerId)
GROUP BY 1
