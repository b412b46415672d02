-- Nulls and distinct non-null values of every log column.
SELECT 'passengerId' AS "column", CAST(count(*) - count(passengerId) AS BIGINT) AS nulls, CAST(count(DISTINCT passengerId) AS BIGINT) AS distinct_values FROM flight_log
UNION ALL SELECT 'flightId', count(*) - count(flightId), count(DISTINCT flightId) FROM flight_log
UNION ALL SELECT 'from', count(*) - count("from"), count(DISTINCT "from") FROM flight_log
UNION ALL SELECT 'to', count(*) - count("to"), count(DISTINCT "to") FROM flight_log
UNION ALL SELECT 'date', count(*) - count(date), count(DISTINCT date) FROM flight_log
UNION ALL SELECT 'seq', count(*) - count(seq), count(DISTINCT seq) FROM flight_log
UNION ALL SELECT 'received_at', count(*) - count(received_at), count(DISTINCT received_at) FROM flight_log
