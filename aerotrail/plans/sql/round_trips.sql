-- Legs per passenger and legs later matched by a leg on the reverse route.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
legs AS (
  SELECT DISTINCT seq, passengerId, "from", "to", day FROM dayed
  WHERE passengerId IS NOT NULL AND "from" IS NOT NULL AND "to" IS NOT NULL AND day IS NOT NULL
)
SELECT a.passengerId, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM legs b
         WHERE b.passengerId = a.passengerId AND b."from" = a."to" AND b."to" = a."from"
           AND b.day >= a.day AND b.seq <> a.seq)) AS BIGINT) AS returned
FROM legs a GROUP BY 1
