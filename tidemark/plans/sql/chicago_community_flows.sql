-- Trip counts between pickup and dropoff areas of the insert-only fact, masked as -1.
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
    FROM cab_trips) WHERE rn = 1),
names AS (SELECT DISTINCT CAST(area_numbe AS BIGINT) AS id, community AS name FROM community_areas
          UNION ALL SELECT -1, '** masked for privacy **'),
flows AS (SELECT CAST(coalesce(pickup_community_area, -1) AS BIGINT) AS pu,
                 CAST(coalesce(dropoff_community_area, -1) AS BIGINT) AS du, count(*) AS trips
          FROM fact GROUP BY ALL)
SELECT pu AS pickup_community_area, du AS dropoff_community_area, p.name AS pickup_name,
       d.name AS dropoff_name, trips
FROM flows LEFT JOIN names p ON p.id = pu LEFT JOIN names d ON d.id = du
