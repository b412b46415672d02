-- The 100 passengers with the most flight rows (ties: smaller id), then matched with names.
WITH counts AS (
  SELECT passengerId, count(flightId) AS flights FROM flight_log GROUP BY passengerId
),
top AS (
  SELECT * FROM counts ORDER BY flights DESC, passengerId ASC NULLS FIRST LIMIT 100
)
SELECT t.passengerId AS Passenger_ID, CAST(t.flights AS BIGINT) AS Number_of_Flights,
       p.firstName AS First_name, p.lastName AS Last_name
FROM top t JOIN passengers p ON p.passengerId = t.passengerId
ORDER BY Number_of_Flights DESC, Passenger_ID, First_name NULLS FIRST, Last_name NULLS FIRST
