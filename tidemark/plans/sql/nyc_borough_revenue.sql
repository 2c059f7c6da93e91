-- Revenue per pickup borough and month for files with zone ids.
-- The staging parse: line 1 skipped, trailing CR dropped, comma split, layout by type and
-- month, field count met, every read non-empty field convertible.
WITH d AS (
  SELECT file_url, line_no, regexp_replace(line, '\r$', '') AS text,
         split_part(regexp_extract(file_url, '[^/]*$'), '_', 1) AS file_type,
         CAST(regexp_extract(file_url, '_tripdata_(\d{4}-\d{2})\.csv$', 1) || '-01' AS DATE) AS trip_month
  FROM landed_lines
  WHERE line_no <> 1
    AND regexp_matches(regexp_extract(file_url, '[^/]*$'), '^[A-Za-z0-9]+_tripdata_\d{4}-\d{2}\.csv$')),
l AS (
  SELECT *, string_split(text, ',') AS f, len(string_split(text, ',')) AS n,
         CASE WHEN file_type = 'yellow' AND trip_month < DATE '2015-01-01' THEN 'yellow_v1'
              WHEN file_type = 'yellow' AND trip_month < DATE '2016-07-01' THEN 'yellow_v2'
              WHEN file_type = 'yellow' THEN 'yellow_v3'
              WHEN file_type = 'green' AND trip_month < DATE '2015-01-01' THEN 'green_v1'
              WHEN file_type = 'green' AND trip_month < DATE '2017-01-01' THEN 'green_v2'
              WHEN file_type = 'green' THEN 'green_v3'
              WHEN file_type = 'fhvhv' THEN 'fhvhv' END AS layout
  FROM d),
r AS (
  SELECT file_url, line_no, text, file_type, trip_month, layout, n,
    CASE layout WHEN 'yellow_v1' THEN f[1] WHEN 'yellow_v2' THEN f[1] WHEN 'yellow_v3' THEN f[1] WHEN 'green_v1' THEN f[1] WHEN 'green_v2' THEN f[1] WHEN 'green_v3' THEN f[1] END AS raw_vendor_id,
    CASE layout WHEN 'fhvhv' THEN f[1] END AS raw_hvfhs_license_num,
    CASE layout WHEN 'yellow_v1' THEN f[2] WHEN 'yellow_v2' THEN f[2] WHEN 'yellow_v3' THEN f[2] WHEN 'green_v1' THEN f[2] WHEN 'green_v2' THEN f[2] WHEN 'green_v3' THEN f[2] WHEN 'fhvhv' THEN f[3] END AS raw_pickup_datetime,
    CASE layout WHEN 'yellow_v1' THEN f[3] WHEN 'yellow_v2' THEN f[3] WHEN 'yellow_v3' THEN f[3] WHEN 'green_v1' THEN f[3] WHEN 'green_v2' THEN f[3] WHEN 'green_v3' THEN f[3] WHEN 'fhvhv' THEN f[4] END AS raw_dropoff_datetime,
    CASE layout WHEN 'yellow_v1' THEN f[4] WHEN 'yellow_v2' THEN f[4] WHEN 'yellow_v3' THEN f[4] WHEN 'green_v1' THEN f[10] WHEN 'green_v2' THEN f[10] WHEN 'green_v3' THEN f[8] END AS raw_passenger_count,
    CASE layout WHEN 'yellow_v1' THEN f[5] WHEN 'yellow_v2' THEN f[5] WHEN 'yellow_v3' THEN f[5] WHEN 'green_v1' THEN f[11] WHEN 'green_v2' THEN f[11] WHEN 'green_v3' THEN f[9] END AS raw_trip_distance,
    CASE layout WHEN 'yellow_v1' THEN f[6] WHEN 'yellow_v2' THEN f[6] WHEN 'green_v1' THEN f[6] WHEN 'green_v2' THEN f[6] END AS raw_pickup_longitude,
    CASE layout WHEN 'yellow_v1' THEN f[7] WHEN 'yellow_v2' THEN f[7] WHEN 'green_v1' THEN f[7] WHEN 'green_v2' THEN f[7] END AS raw_pickup_latitude,
    CASE layout WHEN 'yellow_v1' THEN f[8] WHEN 'yellow_v2' THEN f[8] WHEN 'yellow_v3' THEN f[6] WHEN 'green_v1' THEN f[5] WHEN 'green_v2' THEN f[5] WHEN 'green_v3' THEN f[5] END AS raw_rate_code_id,
    CASE layout WHEN 'yellow_v1' THEN f[9] WHEN 'yellow_v2' THEN f[9] WHEN 'yellow_v3' THEN f[7] WHEN 'green_v1' THEN f[4] WHEN 'green_v2' THEN f[4] WHEN 'green_v3' THEN f[4] WHEN 'fhvhv' THEN f[7] END AS raw_store_and_fwd_flag,
    CASE layout WHEN 'yellow_v1' THEN f[10] WHEN 'yellow_v2' THEN f[10] WHEN 'green_v1' THEN f[8] WHEN 'green_v2' THEN f[8] END AS raw_dropoff_longitude,
    CASE layout WHEN 'yellow_v1' THEN f[11] WHEN 'yellow_v2' THEN f[11] WHEN 'green_v1' THEN f[9] WHEN 'green_v2' THEN f[9] END AS raw_dropoff_latitude,
    CASE layout WHEN 'yellow_v3' THEN f[8] WHEN 'green_v3' THEN f[6] WHEN 'fhvhv' THEN f[5] END AS raw_pickup_locationid,
    CASE layout WHEN 'yellow_v3' THEN f[9] WHEN 'green_v3' THEN f[7] WHEN 'fhvhv' THEN f[6] END AS raw_dropoff_locationid,
    CASE layout WHEN 'yellow_v1' THEN f[12] WHEN 'yellow_v2' THEN f[12] WHEN 'yellow_v3' THEN f[10] WHEN 'green_v1' THEN f[19] WHEN 'green_v2' THEN f[20] WHEN 'green_v3' THEN f[18] END AS raw_payment_type,
    CASE layout WHEN 'yellow_v1' THEN f[13] WHEN 'yellow_v2' THEN f[13] WHEN 'yellow_v3' THEN f[11] WHEN 'green_v1' THEN f[12] WHEN 'green_v2' THEN f[12] WHEN 'green_v3' THEN f[10] END AS raw_fare_amount,
    CASE layout WHEN 'yellow_v1' THEN f[14] WHEN 'yellow_v2' THEN f[14] WHEN 'yellow_v3' THEN f[12] WHEN 'green_v1' THEN f[13] WHEN 'green_v2' THEN f[13] WHEN 'green_v3' THEN f[11] END AS raw_extra,
    CASE layout WHEN 'yellow_v1' THEN f[15] WHEN 'yellow_v2' THEN f[15] WHEN 'yellow_v3' THEN f[13] WHEN 'green_v1' THEN f[14] WHEN 'green_v2' THEN f[14] WHEN 'green_v3' THEN f[12] END AS raw_mta_tax,
    CASE layout WHEN 'yellow_v1' THEN f[16] WHEN 'yellow_v2' THEN f[16] WHEN 'yellow_v3' THEN f[14] WHEN 'green_v1' THEN f[15] WHEN 'green_v2' THEN f[15] WHEN 'green_v3' THEN f[13] END AS raw_tip_amount,
    CASE layout WHEN 'yellow_v1' THEN f[17] WHEN 'yellow_v2' THEN f[17] WHEN 'yellow_v3' THEN f[15] WHEN 'green_v1' THEN f[16] WHEN 'green_v2' THEN f[16] WHEN 'green_v3' THEN f[14] END AS raw_tolls_amount,
    CASE layout WHEN 'green_v1' THEN f[17] WHEN 'green_v2' THEN f[17] WHEN 'green_v3' THEN f[15] END AS raw_ehail_fee,
    CASE layout WHEN 'yellow_v2' THEN f[18] WHEN 'yellow_v3' THEN f[16] WHEN 'green_v2' THEN f[18] WHEN 'green_v3' THEN f[16] END AS raw_improvement_surcharge,
    CASE layout WHEN 'yellow_v1' THEN f[18] WHEN 'yellow_v2' THEN f[19] WHEN 'yellow_v3' THEN f[17] WHEN 'green_v1' THEN f[18] WHEN 'green_v2' THEN f[19] WHEN 'green_v3' THEN f[17] END AS raw_total_amount,
    CASE layout WHEN 'green_v1' THEN f[20] WHEN 'green_v2' THEN f[21] WHEN 'green_v3' THEN f[19] END AS raw_trip_type
  FROM l WHERE layout IS NOT NULL),
typed AS (
  SELECT *,
    nullif(raw_vendor_id, '') AS vendor_id,
    nullif(raw_hvfhs_license_num, '') AS hvfhs_license_num,
    try_strptime(nullif(raw_pickup_datetime, ''), '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
    try_strptime(nullif(raw_dropoff_datetime, ''), '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
    TRY_CAST(nullif(raw_passenger_count, '') AS BIGINT) AS passenger_count,
    TRY_CAST(nullif(raw_trip_distance, '') AS DECIMAL(18,3)) AS trip_distance,
    TRY_CAST(nullif(raw_pickup_longitude, '') AS DOUBLE) AS pickup_longitude,
    TRY_CAST(nullif(raw_pickup_latitude, '') AS DOUBLE) AS pickup_latitude,
    TRY_CAST(nullif(raw_rate_code_id, '') AS INTEGER) AS rate_code_id,
    nullif(raw_store_and_fwd_flag, '') AS store_and_fwd_flag,
    TRY_CAST(nullif(raw_dropoff_longitude, '') AS DOUBLE) AS dropoff_longitude,
    TRY_CAST(nullif(raw_dropoff_latitude, '') AS DOUBLE) AS dropoff_latitude,
    TRY_CAST(nullif(raw_pickup_locationid, '') AS INTEGER) AS pickup_locationid,
    TRY_CAST(nullif(raw_dropoff_locationid, '') AS INTEGER) AS dropoff_locationid,
    nullif(raw_payment_type, '') AS payment_type,
    TRY_CAST(nullif(raw_fare_amount, '') AS DECIMAL(9,2)) AS fare_amount,
    TRY_CAST(nullif(raw_extra, '') AS DECIMAL(9,2)) AS extra,
    TRY_CAST(nullif(raw_mta_tax, '') AS DECIMAL(9,2)) AS mta_tax,
    TRY_CAST(nullif(raw_tip_amount, '') AS DECIMAL(9,2)) AS tip_amount,
    TRY_CAST(nullif(raw_tolls_amount, '') AS DECIMAL(9,2)) AS tolls_amount,
    TRY_CAST(nullif(raw_ehail_fee, '') AS DECIMAL(9,2)) AS ehail_fee,
    TRY_CAST(nullif(raw_improvement_surcharge, '') AS DECIMAL(9,2)) AS improvement_surcharge,
    TRY_CAST(nullif(raw_total_amount, '') AS DECIMAL(9,2)) AS total_amount,
    TRY_CAST(nullif(raw_trip_type, '') AS INTEGER) AS trip_type
  FROM r),
staged AS (
  SELECT *, CASE WHEN (CASE layout WHEN 'yellow_v1' THEN n <> 18 WHEN 'yellow_v2' THEN n <> 19 WHEN 'yellow_v3' THEN n < 17 WHEN 'green_v1' THEN n < 20 WHEN 'green_v2' THEN n < 21 WHEN 'green_v3' THEN n < 19 WHEN 'fhvhv' THEN n < 7 END) THEN 'field_count'
                 WHEN (raw_pickup_datetime <> '' AND try_strptime(nullif(raw_pickup_datetime, ''), '%Y-%m-%d %H:%M:%S') IS NULL) OR (raw_dropoff_datetime <> '' AND try_strptime(nullif(raw_dropoff_datetime, ''), '%Y-%m-%d %H:%M:%S') IS NULL) OR (raw_passenger_count <> '' AND TRY_CAST(nullif(raw_passenger_count, '') AS BIGINT) IS NULL) OR (raw_trip_distance <> '' AND TRY_CAST(nullif(raw_trip_distance, '') AS DECIMAL(18,3)) IS NULL) OR (raw_pickup_longitude <> '' AND TRY_CAST(nullif(raw_pickup_longitude, '') AS DOUBLE) IS NULL) OR (raw_pickup_latitude <> '' AND TRY_CAST(nullif(raw_pickup_latitude, '') AS DOUBLE) IS NULL) OR (raw_rate_code_id <> '' AND TRY_CAST(nullif(raw_rate_code_id, '') AS INTEGER) IS NULL) OR (raw_dropoff_longitude <> '' AND TRY_CAST(nullif(raw_dropoff_longitude, '') AS DOUBLE) IS NULL) OR (raw_dropoff_latitude <> '' AND TRY_CAST(nullif(raw_dropoff_latitude, '') AS DOUBLE) IS NULL) OR (raw_pickup_locationid <> '' AND TRY_CAST(nullif(raw_pickup_locationid, '') AS INTEGER) IS NULL) OR (raw_dropoff_locationid <> '' AND TRY_CAST(nullif(raw_dropoff_locationid, '') AS INTEGER) IS NULL) OR (raw_fare_amount <> '' AND TRY_CAST(nullif(raw_fare_amount, '') AS DECIMAL(9,2)) IS NULL) OR (raw_extra <> '' AND TRY_CAST(nullif(raw_extra, '') AS DECIMAL(9,2)) IS NULL) OR (raw_mta_tax <> '' AND TRY_CAST(nullif(raw_mta_tax, '') AS DECIMAL(9,2)) IS NULL) OR (raw_tip_amount <> '' AND TRY_CAST(nullif(raw_tip_amount, '') AS DECIMAL(9,2)) IS NULL) OR (raw_tolls_amount <> '' AND TRY_CAST(nullif(raw_tolls_amount, '') AS DECIMAL(9,2)) IS NULL) OR (raw_ehail_fee <> '' AND TRY_CAST(nullif(raw_ehail_fee, '') AS DECIMAL(9,2)) IS NULL) OR (raw_improvement_surcharge <> '' AND TRY_CAST(nullif(raw_improvement_surcharge, '') AS DECIMAL(9,2)) IS NULL) OR (raw_total_amount <> '' AND TRY_CAST(nullif(raw_total_amount, '') AS DECIMAL(9,2)) IS NULL) OR (raw_trip_type <> '' AND TRY_CAST(nullif(raw_trip_type, '') AS INTEGER) IS NULL) THEN 'conversion' END AS reason
  FROM typed),
acc AS (SELECT * FROM staged WHERE reason IS NULL)
SELECT z.borough, CAST(date_trunc('month', a.pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips, CAST(sum(a.total_amount) AS DECIMAL(19,2)) AS total_amount FROM acc a JOIN taxi_zones z ON z.location_id = a.pickup_locationid WHERE a.layout IN ('yellow_v3', 'green_v3') GROUP BY ALL
