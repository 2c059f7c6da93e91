-- Trips and revenue per company (NULL as UNKNOWN) and start month of the insert-only fact.
WITH fact AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY batch_no,
             trip_total DESC NULLS LAST, taxi_id DESC NULLS LAST, trip_start_timestamp DESC NULLS LAST, trip_end_timestamp DESC NULLS LAST,
             trip_seconds DESC NULLS LAST, trip_miles DESC NULLS LAST, pickup_census_tract DESC NULLS LAST,
             dropoff_census_tract DESC NULLS LAST, pickup_community_area DESC NULLS LAST,
             dropoff_community_area DESC NULLS LAST, fare DESC NULLS LAST, tips DESC NULLS LAST,
             tolls DESC NULLS LAST, extras DESC NULLS LAST, payment_type DESC NULLS LAST, company DESC NULLS LAST,
             pickup_centroid_latitude DESC NULLS LAST, pickup_centroid_longitude DESC NULLS LAST,
             pickup_centroid_location DESC NULLS LAST, dropoff_centroid_latitude DESC NULLS LAST,
             dropoff_centroid_longitude DESC NULLS LAST, dropoff_centroid_location DESC NULLS LAST) AS rn
    FROM cab_trips) WHERE rn = 1)
SELECT coalesce(company, 'UNKNOWN') AS company,
       CAST(date_trunc('month', try_strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS trip_month,
       count(*) AS trips, CAST(sum(CASE WHEN regexp_matches(trip_total, '^\$?[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(trip_total, '$', '') AS DECIMAL(9,2)) END) AS DECIMAL(19,2)) AS trip_total
FROM fact GROUP BY ALL
