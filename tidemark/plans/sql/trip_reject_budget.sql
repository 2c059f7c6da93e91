-- Per trip file: data lines, rejected lines and the status against the limit of 10,000.
-- A line is rejected when its field count misses the layout's (exactly 18 or 19 for the two
-- oldest yellow layouts, at least the count read otherwise) or a read non-empty field does
-- not convert to its type.
WITH d AS (
  SELECT file_url, string_split(regexp_replace(line, '\r$', ''), ',') AS f,
         split_part(regexp_extract(file_url, '[^/]*$'), '_', 1) AS type,
         regexp_extract(file_url, '_tripdata_(\d{4}-\d{2})\.csv$', 1) AS m
  FROM landed_lines
  WHERE line_no <> 1
    AND regexp_matches(regexp_extract(file_url, '[^/]*$'), '^[A-Za-z0-9]+_tripdata_\d{4}-\d{2}\.csv$')),
l AS (
  SELECT file_url, f, len(f) AS n,
         CASE WHEN type = 'yellow' AND m < '2015-01' THEN 'yellow_v1'
              WHEN type = 'yellow' AND m < '2016-07' THEN 'yellow_v2'
              WHEN type = 'yellow' THEN 'yellow_v3'
              WHEN type = 'green' AND m < '2015-01' THEN 'green_v1'
              WHEN type = 'green' AND m < '2017-01' THEN 'green_v2'
              WHEN type = 'green' THEN 'green_v3'
              WHEN type = 'fhvhv' THEN 'fhvhv' END AS layout
  FROM d),
r AS (
  SELECT file_url,
         CASE layout
           WHEN 'yellow_v1' THEN n <> 18
           WHEN 'yellow_v2' THEN n <> 19
           WHEN 'yellow_v3' THEN n < 17
           WHEN 'green_v1' THEN n < 20
           WHEN 'green_v2' THEN n < 21
           WHEN 'green_v3' THEN n < 19
           WHEN 'fhvhv' THEN n < 7
         END
         OR coalesce(CASE layout
           WHEN 'yellow_v1' THEN (f[2] <> '' AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[4] <> '' AND TRY_CAST(f[4] AS BIGINT) IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS DECIMAL(18,3)) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS DOUBLE) IS NULL)
             OR (f[7] <> '' AND TRY_CAST(f[7] AS DOUBLE) IS NULL)
             OR (f[8] <> '' AND TRY_CAST(f[8] AS INTEGER) IS NULL)
             OR (f[10] <> '' AND TRY_CAST(f[10] AS DOUBLE) IS NULL)
             OR (f[11] <> '' AND TRY_CAST(f[11] AS DOUBLE) IS NULL)
             OR (f[13] <> '' AND TRY_CAST(f[13] AS DECIMAL(9,2)) IS NULL)
             OR (f[14] <> '' AND TRY_CAST(f[14] AS DECIMAL(9,2)) IS NULL)
             OR (f[15] <> '' AND TRY_CAST(f[15] AS DECIMAL(9,2)) IS NULL)
             OR (f[16] <> '' AND TRY_CAST(f[16] AS DECIMAL(9,2)) IS NULL)
             OR (f[17] <> '' AND TRY_CAST(f[17] AS DECIMAL(9,2)) IS NULL)
             OR (f[18] <> '' AND TRY_CAST(f[18] AS DECIMAL(9,2)) IS NULL)
           WHEN 'yellow_v2' THEN (f[2] <> '' AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[4] <> '' AND TRY_CAST(f[4] AS BIGINT) IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS DECIMAL(18,3)) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS DOUBLE) IS NULL)
             OR (f[7] <> '' AND TRY_CAST(f[7] AS DOUBLE) IS NULL)
             OR (f[8] <> '' AND TRY_CAST(f[8] AS INTEGER) IS NULL)
             OR (f[10] <> '' AND TRY_CAST(f[10] AS DOUBLE) IS NULL)
             OR (f[11] <> '' AND TRY_CAST(f[11] AS DOUBLE) IS NULL)
             OR (f[13] <> '' AND TRY_CAST(f[13] AS DECIMAL(9,2)) IS NULL)
             OR (f[14] <> '' AND TRY_CAST(f[14] AS DECIMAL(9,2)) IS NULL)
             OR (f[15] <> '' AND TRY_CAST(f[15] AS DECIMAL(9,2)) IS NULL)
             OR (f[16] <> '' AND TRY_CAST(f[16] AS DECIMAL(9,2)) IS NULL)
             OR (f[17] <> '' AND TRY_CAST(f[17] AS DECIMAL(9,2)) IS NULL)
             OR (f[18] <> '' AND TRY_CAST(f[18] AS DECIMAL(9,2)) IS NULL)
             OR (f[19] <> '' AND TRY_CAST(f[19] AS DECIMAL(9,2)) IS NULL)
           WHEN 'yellow_v3' THEN (f[2] <> '' AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[4] <> '' AND TRY_CAST(f[4] AS BIGINT) IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS DECIMAL(18,3)) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS INTEGER) IS NULL)
             OR (f[8] <> '' AND TRY_CAST(f[8] AS INTEGER) IS NULL)
             OR (f[9] <> '' AND TRY_CAST(f[9] AS INTEGER) IS NULL)
             OR (f[11] <> '' AND TRY_CAST(f[11] AS DECIMAL(9,2)) IS NULL)
             OR (f[12] <> '' AND TRY_CAST(f[12] AS DECIMAL(9,2)) IS NULL)
             OR (f[13] <> '' AND TRY_CAST(f[13] AS DECIMAL(9,2)) IS NULL)
             OR (f[14] <> '' AND TRY_CAST(f[14] AS DECIMAL(9,2)) IS NULL)
             OR (f[15] <> '' AND TRY_CAST(f[15] AS DECIMAL(9,2)) IS NULL)
             OR (f[16] <> '' AND TRY_CAST(f[16] AS DECIMAL(9,2)) IS NULL)
             OR (f[17] <> '' AND TRY_CAST(f[17] AS DECIMAL(9,2)) IS NULL)
           WHEN 'green_v1' THEN (f[2] <> '' AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS INTEGER) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS DOUBLE) IS NULL)
             OR (f[7] <> '' AND TRY_CAST(f[7] AS DOUBLE) IS NULL)
             OR (f[8] <> '' AND TRY_CAST(f[8] AS DOUBLE) IS NULL)
             OR (f[9] <> '' AND TRY_CAST(f[9] AS DOUBLE) IS NULL)
             OR (f[10] <> '' AND TRY_CAST(f[10] AS BIGINT) IS NULL)
             OR (f[11] <> '' AND TRY_CAST(f[11] AS DECIMAL(18,3)) IS NULL)
             OR (f[12] <> '' AND TRY_CAST(f[12] AS DECIMAL(9,2)) IS NULL)
             OR (f[13] <> '' AND TRY_CAST(f[13] AS DECIMAL(9,2)) IS NULL)
             OR (f[14] <> '' AND TRY_CAST(f[14] AS DECIMAL(9,2)) IS NULL)
             OR (f[15] <> '' AND TRY_CAST(f[15] AS DECIMAL(9,2)) IS NULL)
             OR (f[16] <> '' AND TRY_CAST(f[16] AS DECIMAL(9,2)) IS NULL)
             OR (f[17] <> '' AND TRY_CAST(f[17] AS DECIMAL(9,2)) IS NULL)
             OR (f[18] <> '' AND TRY_CAST(f[18] AS DECIMAL(9,2)) IS NULL)
             OR (f[20] <> '' AND TRY_CAST(f[20] AS INTEGER) IS NULL)
           WHEN 'green_v2' THEN (f[2] <> '' AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS INTEGER) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS DOUBLE) IS NULL)
             OR (f[7] <> '' AND TRY_CAST(f[7] AS DOUBLE) IS NULL)
             OR (f[8] <> '' AND TRY_CAST(f[8] AS DOUBLE) IS NULL)
             OR (f[9] <> '' AND TRY_CAST(f[9] AS DOUBLE) IS NULL)
             OR (f[10] <> '' AND TRY_CAST(f[10] AS BIGINT) IS NULL)
             OR (f[11] <> '' AND TRY_CAST(f[11] AS DECIMAL(18,3)) IS NULL)
             OR (f[12] <> '' AND TRY_CAST(f[12] AS DECIMAL(9,2)) IS NULL)
             OR (f[13] <> '' AND TRY_CAST(f[13] AS DECIMAL(9,2)) IS NULL)
             OR (f[14] <> '' AND TRY_CAST(f[14] AS DECIMAL(9,2)) IS NULL)
             OR (f[15] <> '' AND TRY_CAST(f[15] AS DECIMAL(9,2)) IS NULL)
             OR (f[16] <> '' AND TRY_CAST(f[16] AS DECIMAL(9,2)) IS NULL)
             OR (f[17] <> '' AND TRY_CAST(f[17] AS DECIMAL(9,2)) IS NULL)
             OR (f[18] <> '' AND TRY_CAST(f[18] AS DECIMAL(9,2)) IS NULL)
             OR (f[19] <> '' AND TRY_CAST(f[19] AS DECIMAL(9,2)) IS NULL)
             OR (f[21] <> '' AND TRY_CAST(f[21] AS INTEGER) IS NULL)
           WHEN 'green_v3' THEN (f[2] <> '' AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS INTEGER) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS INTEGER) IS NULL)
             OR (f[7] <> '' AND TRY_CAST(f[7] AS INTEGER) IS NULL)
             OR (f[8] <> '' AND TRY_CAST(f[8] AS BIGINT) IS NULL)
             OR (f[9] <> '' AND TRY_CAST(f[9] AS DECIMAL(18,3)) IS NULL)
             OR (f[10] <> '' AND TRY_CAST(f[10] AS DECIMAL(9,2)) IS NULL)
             OR (f[11] <> '' AND TRY_CAST(f[11] AS DECIMAL(9,2)) IS NULL)
             OR (f[12] <> '' AND TRY_CAST(f[12] AS DECIMAL(9,2)) IS NULL)
             OR (f[13] <> '' AND TRY_CAST(f[13] AS DECIMAL(9,2)) IS NULL)
             OR (f[14] <> '' AND TRY_CAST(f[14] AS DECIMAL(9,2)) IS NULL)
             OR (f[15] <> '' AND TRY_CAST(f[15] AS DECIMAL(9,2)) IS NULL)
             OR (f[16] <> '' AND TRY_CAST(f[16] AS DECIMAL(9,2)) IS NULL)
             OR (f[17] <> '' AND TRY_CAST(f[17] AS DECIMAL(9,2)) IS NULL)
             OR (f[19] <> '' AND TRY_CAST(f[19] AS INTEGER) IS NULL)
           WHEN 'fhvhv' THEN (f[3] <> '' AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[4] <> '' AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NULL)
             OR (f[5] <> '' AND TRY_CAST(f[5] AS INTEGER) IS NULL)
             OR (f[6] <> '' AND TRY_CAST(f[6] AS INTEGER) IS NULL)
         END, false) AS rejected
  FROM l WHERE layout IS NOT NULL)
SELECT file_url, count(*) AS data_lines, count(*) FILTER (WHERE rejected) AS rejected,
       CASE WHEN count(*) FILTER (WHERE rejected) > 10000 THEN 'fail'
            WHEN count(*) FILTER (WHERE rejected) >= 1 THEN 'warn'
            ELSE 'ok' END AS status
FROM r GROUP BY file_url
