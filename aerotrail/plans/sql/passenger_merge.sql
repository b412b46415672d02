-- Current name of every passenger after the change feed.
WITH last AS (
  SELECT passengerId, arg_max((lower(trim(change)), firstName, lastName), (changed_at, update_id)) AS l
  FROM passenger_updates GROUP BY 1
),
unchanged AS (
  SELECT passengerId, firstName, lastName,
         row_number() OVER (PARTITION BY passengerId ORDER BY firstName NULLS FIRST, lastName NULLS FIRST) AS rn
  FROM passengers p WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.passengerId = p.passengerId)
)
SELECT passengerId, firstName, lastName FROM unchanged WHERE rn = 1
UNION ALL
SELECT passengerId, l[2], l[3] FROM last WHERE l[1] = 'upsert'
