-- Per export file: kind, cleaned header, whether it matches the kind's schema, and data lines.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM export_lines
),
f AS (
  SELECT file_name, split_part(file_name, '/', 2) AS kind,
         max(text) FILTER (WHERE line_no = 1) AS header,
         CAST(count(*) FILTER (WHERE line_no <> 1 AND text <> '') AS BIGINT) AS data_lines
  FROM l GROUP BY 1
)
SELECT file_name, kind, header,
       coalesce(CASE kind WHEN 'flights' THEN lower(header) = 'passengerid,flightid,from,to,date'
                          WHEN 'passengers' THEN lower(header) = 'passengerid,firstname,lastname' END, false) AS accepted,
       data_lines
FROM f
