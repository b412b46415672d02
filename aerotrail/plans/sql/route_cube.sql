-- Rows per (from, to), per from, per to and overall.
SELECT "from", "to", grouping("from") = 1 AS from_all, grouping("to") = 1 AS to_all,
       CAST(count(*) AS BIGINT) AS rows
FROM flight_log GROUP BY CUBE ("from", "to")
