-- Data lines (CR dropped, blank ignored) delivered at least twice within a trip file.
WITH d AS (
  SELECT file_url, line_no, regexp_replace(line, '\r$', '') AS line FROM landed_lines
  WHERE line_no <> 1
    AND regexp_matches(regexp_extract(file_url, '[^/]*$'), '^[A-Za-z0-9]+_tripdata_\d{4}-\d{2}\.csv$'))
SELECT file_url, line, count(*) AS copies, min(line_no) AS first_line_no
FROM d WHERE line <> '' GROUP BY file_url, line HAVING count(*) >= 2
