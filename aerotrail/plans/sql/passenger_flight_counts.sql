-- Rows with a non-null flightId per passengerId; null ids form one group.
SELECT passengerId, CAST(count(flightId) AS BIGINT) AS flights FROM flight_log GROUP BY passengerId
