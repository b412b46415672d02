-- Records and distinct flights of each month, as known at every month end since.
WITH r AS (
  SELECT DISTINCT seq, flightId, date, CAST(timezone('UTC', received_at) AS DATE) AS arrived,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])')
              THEN least(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)
                           + CAST(substr(date, 9, 2) AS INTEGER) - 1,
                         last_day(make_date(CAST(substr(date, 1, 4) AS BIGINT), CAST(substr(date, 6, 2) AS BIGINT), 1)))
         END AS day
  FROM flight_log
),
dated AS (SELECT *, last_day(day) AS own_end FROM r WHERE flightId IS NOT NULL AND day IS NOT NULL),
ends AS (
  SELECT DISTINCT last_day(CAST(m AS DATE)) AS known_by
  FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(day)) FROM dated),
                                      (SELECT max(arrived) FROM r), INTERVAL 1 MONTH)) AS m)
)
SELECT CAST(year(own_end) AS INTEGER) AS year, CAST(month(own_end) AS INTEGER) AS month, known_by,
       count(*) FILTER (WHERE arrived <= known_by) AS records,
       count(DISTINCT (flightId, date)) FILTER (WHERE arrived <= known_by) AS flights
FROM dated JOIN ends ON known_by >= own_end
GROUP BY own_end, known_by
