-- Trip files of known providers from 2015-01 on, numbered by month then type.
WITH f AS (
  SELECT DISTINCT regexp_extract(file_url, '[^/]*$') AS filename FROM landed_lines
  WHERE regexp_matches(regexp_extract(file_url, '[^/]*$'), '^[A-Za-z0-9]+_tripdata_\d{4}-\d{2}\.csv$')),
t AS (SELECT filename, split_part(filename, '_', 1) AS type,
             CAST(regexp_extract(filename, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS trip_month FROM f)
SELECT CAST(row_number() OVER (ORDER BY trip_month, type) AS INTEGER) AS load_order, type, trip_month, filename
FROM t WHERE trip_month >= DATE '2015-01-01' AND type IN ('yellow', 'green', 'fhvhv')
