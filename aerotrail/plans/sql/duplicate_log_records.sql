-- Records held more than once.
SELECT seq, CAST(count(*) AS BIGINT) AS copies, any_value(passengerId) AS passengerId, any_value(flightId) AS flightId
FROM flight_log GROUP BY seq HAVING count(*) > 1
