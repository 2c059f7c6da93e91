-- Layout and number of fields read for each trip file, by provider and month.
WITH f AS (
  SELECT DISTINCT regexp_extract(file_url, '[^/]*$') AS filename FROM landed_lines
  WHERE regexp_matches(regexp_extract(file_url, '[^/]*$'), '^[A-Za-z0-9]+_tripdata_\d{4}-\d{2}\.csv$')),
t AS (SELECT filename, split_part(filename, '_', 1) AS type,
             regexp_extract(filename, '(\d{4}-\d{2})', 1) AS m FROM f)
SELECT filename,
       CASE WHEN type = 'yellow' AND m < '2015-01' THEN 'yellow_v1'
            WHEN type = 'yellow' AND m < '2016-07' THEN 'yellow_v2'
            WHEN type = 'yellow' THEN 'yellow_v3'
            WHEN type = 'green' AND m < '2015-01' THEN 'green_v1'
            WHEN type = 'green' AND m < '2017-01' THEN 'green_v2'
            WHEN type = 'green' THEN 'green_v3'
            WHEN type = 'fhvhv' THEN 'fhvhv' END AS layout,
       CAST(CASE WHEN type = 'yellow' AND m < '2015-01' THEN 18
            WHEN type = 'yellow' AND m < '2016-07' THEN 19
            WHEN type = 'yellow' THEN 17
            WHEN type = 'green' AND m < '2015-01' THEN 20
            WHEN type = 'green' AND m < '2017-01' THEN 21
            WHEN type = 'green' THEN 19
            WHEN type = 'fhvhv' THEN 7 END AS INTEGER) AS fields_read
FROM t
