-- One row per trip file URL: type, first day of its month, site and file name.
SELECT DISTINCT split_part(regexp_extract(file_url, '[^/]*$'), '_', 1) AS type,
       CAST(regexp_extract(file_url, '_tripdata_(\d{4}-\d{2})\.csv$', 1) || '-01' AS DATE) AS trip_month,
       regexp_extract(file_url, '^(.*)/[^/]*$', 1) AS site_url,
       regexp_extract(file_url, '[^/]*$') AS filename
FROM landed_lines
WHERE regexp_matches(regexp_extract(file_url, '[^/]*$'), '^[A-Za-z0-9]+_tripdata_\d{4}-\d{2}\.csv$')
