-- Each stored country text, its uses and its trimmed upper-case form.
WITH v AS (SELECT "from" AS value FROM flight_log UNION ALL SELECT "to" FROM flight_log)
SELECT value, CAST(count(*) AS BIGINT) AS uses,
       upper(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normal
FROM v WHERE value IS NOT NULL GROUP BY 1
