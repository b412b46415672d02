-- Passenger pairs with more than three joined row pairs on the same flight and date.
SELECT a.passengerId AS Passenger_1_ID, b.passengerId AS Passenger_2_ID,
       CAST(count(*) AS BIGINT) AS Number_of_Flights_Together
FROM flight_log a JOIN flight_log b
  ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
GROUP BY 1, 2 HAVING count(*) > 3
ORDER BY 3 DESC, 1, 2
