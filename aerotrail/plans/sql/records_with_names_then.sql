-- Each record with its passenger's name as of the record's arrival.
WITH r AS (SELECT DISTINCT seq, passengerId, flightId, received_at FROM flight_log),
then_changed AS (
  SELECT r.seq, arg_max((lower(trim(change)), firstName, lastName), (changed_at, update_id)) AS l
  FROM r JOIN passenger_updates u ON u.passengerId = r.passengerId AND u.changed_at <= r.received_at
  GROUP BY 1
)
SELECT r.seq, r.passengerId, r.flightId, r.received_at,
       CASE WHEN l[1] = 'upsert' THEN l[2] END AS firstName, CASE WHEN l[1] = 'upsert' THEN l[3] END AS lastName
FROM r JOIN then_changed USING (seq)
UNION ALL
SELECT r.seq, r.passengerId, r.flightId, r.received_at, p.firstName, p.lastName
FROM r LEFT JOIN passengers p ON p.passengerId = r.passengerId
WHERE r.seq NOT IN (SELECT seq FROM then_changed)
