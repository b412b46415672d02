-- Flew-together pairs (more than three joined row pairs) with both passengers' names.
WITH pairs AS (
  SELECT a.passengerId AS passenger_1, b.passengerId AS passenger_2, count(*) AS together
  FROM flight_log a JOIN flight_log b
    ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
  GROUP BY 1, 2 HAVING count(*) > 3
)
SELECT p.passenger_1, n1.firstName AS first_name_1, n1.lastName AS last_name_1,
       p.passenger_2, n2.firstName AS first_name_2, n2.lastName AS last_name_2,
       CAST(p.together AS BIGINT) AS together
FROM pairs p
LEFT JOIN passengers n1 ON n1.passengerId = p.passenger_1
LEFT JOIN passengers n2 ON n2.passengerId = p.passenger_2
