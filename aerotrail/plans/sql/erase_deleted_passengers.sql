-- The flight log without the ids of passengers whose last change is a delete.
WITH last AS (
  SELECT passengerId, arg_max(lower(trim(change)), (changed_at, update_id)) AS change FROM passenger_updates GROUP BY 1
)
SELECT CASE WHEN last.change = 'delete' THEN NULL ELSE f.passengerId END AS passengerId,
       flightId, "from", "to", date, seq, received_at
FROM flight_log f LEFT JOIN last ON last.passengerId = f.passengerId
