-- How many passenger pairs have each joined-row-pair count.
WITH totals AS (
  SELECT a.passengerId AS p1, b.passengerId AS p2, count(*) AS together
  FROM flight_log a JOIN flight_log b
    ON a.flightId = b.flightId AND a.date = b.date AND a.passengerId < b.passengerId
  GROUP BY 1, 2
)
SELECT CAST(together AS BIGINT) AS together, CAST(count(*) AS BIGINT) AS pairs FROM totals GROUP BY 1
