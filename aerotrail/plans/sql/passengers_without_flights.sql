-- Passenger-table ids never seen in the flight log.
SELECT p.passengerId, CAST(count(*) AS BIGINT) AS name_rows FROM passengers p
WHERE NOT EXISTS (SELECT 1 FROM flight_log f WHERE f.passengerId = p.passengerId)
GROUP BY 1
