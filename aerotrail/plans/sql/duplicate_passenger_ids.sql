-- Passenger ids held more than once, with distinct name pairs.
SELECT passengerId, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (coalesce(firstName, chr(0)) || chr(1) || coalesce(lastName, chr(0)),
                            firstName IS NULL, lastName IS NULL)) AS BIGINT) AS names
FROM passengers GROUP BY 1 HAVING count(*) > 1
