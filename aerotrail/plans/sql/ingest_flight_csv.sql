-- Typed rows of flight export files whose header matches the flight schema.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM export_lines WHERE starts_with(file_name, 'exports/flights/')
),
accepted AS (SELECT file_name FROM l WHERE line_no = 1 AND lower(text) = 'passengerid,flightid,from,to,date'),
fields AS (
  SELECT l.file_name, l.line_no,
         list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM l JOIN accepted USING (file_name) WHERE l.line_no <> 1 AND l.text <> ''
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS passengerId,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS flightId,
       nullif(f[3], '') AS "from", nullif(f[4], '') AS "to", nullif(f[5], '') AS date
FROM fields
