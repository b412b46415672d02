-- Legs per passenger and legs departing from where the previous one arrived.
WITH legs AS (
  SELECT DISTINCT passengerId, date, seq, "from", "to" FROM flight_log
  WHERE passengerId IS NOT NULL AND date IS NOT NULL
),
linked AS (
  SELECT *, lag("to") OVER (PARTITION BY passengerId ORDER BY date, seq) AS prev_to FROM legs
)
SELECT passengerId, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE prev_to IS NOT NULL AND "from" = prev_to) AS BIGINT) AS connected
FROM linked GROUP BY 1
