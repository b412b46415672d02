-- Rows and distinct flights per (from, to) as stored.
SELECT "from", "to", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (flightId, date)) FILTER (WHERE flightId IS NOT NULL AND date IS NOT NULL) AS BIGINT) AS flights
FROM flight_log GROUP BY 1, 2
