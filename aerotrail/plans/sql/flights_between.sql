-- Log rows whose day lies in 2022-04-01 .. 2022-06-30, with the day.
WITH dayed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
)
SELECT passengerId, flightId, "from", "to", date, seq, received_at, day
FROM dayed WHERE day BETWEEN DATE '2022-04-01' AND DATE '2022-06-30'
