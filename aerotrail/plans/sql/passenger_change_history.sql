-- Each change with when its name held from and until, and whether it is current.
WITH c AS (
  SELECT update_id, passengerId, lower(trim(change)) AS change, firstName, lastName, changed_at,
         lead(changed_at) OVER (PARTITION BY passengerId ORDER BY changed_at, update_id) AS next_at
  FROM passenger_updates
)
SELECT update_id, passengerId, change, firstName, lastName, changed_at AS valid_from, next_at AS valid_to,
       next_at IS NULL AND change = 'upsert' AS current
FROM c
