-- Records that reached the log more than a week after their flight day.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
r AS (SELECT DISTINCT seq, passengerId, flightId, day, received_at FROM dayed WHERE day IS NOT NULL)
SELECT seq, passengerId, flightId, day, received_at,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - day AS INTEGER) AS days_late
FROM r WHERE CAST(timezone('UTC', received_at) AS DATE) - day > 7
