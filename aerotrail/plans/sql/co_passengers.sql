-- Each passenger pair on each flight and date with its joined row pairs.
SELECT a.passengerId AS passenger_1, b.passengerId AS passenger_2, a.flightId, a.date,
       CAST(count(*) AS BIGINT) AS joined
FROM flight_log a JOIN flight_log b
  ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
GROUP BY 1, 2, 3, 4
