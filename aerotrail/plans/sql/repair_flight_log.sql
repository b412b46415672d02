-- Each record with countries and day repaired from its flight number's records.
WITH r AS (
  SELECT DISTINCT seq, passengerId, flightId, "from" AS f, "to" AS t, received_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS good
  FROM flight_log
),
ranked_from AS (
  SELECT flightId, f, row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, f) AS place
  FROM r WHERE f IS NOT NULL GROUP BY flightId, f
),
ranked_to AS (
  SELECT flightId, t, row_number() OVER (PARTITION BY flightId ORDER BY count(*) DESC, t) AS place
  FROM r WHERE t IS NOT NULL GROUP BY flightId, t
),
only_day AS (SELECT flightId, min(good) AS day FROM r GROUP BY 1 HAVING count(DISTINCT good) = 1)
SELECT r.seq, r.passengerId, r.flightId,
       CASE WHEN r.flightId IS NULL THEN r.f ELSE a.f END AS "from",
       CASE WHEN r.flightId IS NULL THEN r.t ELSE b.t END AS "to",
       coalesce(r.good, d.day) AS day, r.received_at
FROM r
LEFT JOIN ranked_from a ON a.flightId = r.flightId AND a.place = 1
LEFT JOIN ranked_to b ON b.flightId = r.flightId AND b.place = 1
LEFT JOIN only_day d ON d.flightId = r.flightId
