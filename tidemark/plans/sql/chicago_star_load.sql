-- Trips of the insert-only fact with the names of their taxi, company, payment type, areas and tracts.
WITH fact AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY batch_no, trip_total DESC NULLS LAST,
             taxi_id DESC NULLS LAST, trip_start_timestamp DESC NULLS LAST, trip_end_timestamp DESC NULLS LAST,
             trip_seconds DESC NULLS LAST, trip_miles DESC NULLS LAST, pickup_census_tract DESC NULLS LAST,
             dropoff_census_tract DESC NULLS LAST, pickup_community_area DESC NULLS LAST,
             dropoff_community_area DESC NULLS LAST, fare DESC NULLS LAST, tips DESC NULLS LAST,
             tolls DESC NULLS LAST, extras DESC NULLS LAST, payment_type DESC NULLS LAST, company DESC NULLS LAST,
             pickup_centroid_latitude DESC NULLS LAST, pickup_centroid_longitude DESC NULLS LAST,
             pickup_centroid_location DESC NULLS LAST, dropoff_centroid_latitude DESC NULLS LAST,
             dropoff_centroid_longitude DESC NULLS LAST, dropoff_centroid_location DESC NULLS LAST) AS rn
    FROM cab_trips) WHERE rn = 1),
areas AS (SELECT DISTINCT area_numbe, community FROM community_areas),
tracts AS (SELECT DISTINCT geoid10, namelsad10 FROM census_tracts)
SELECT trip_id, batch_no, taxi_id, coalesce(company, 'UNKNOWN') AS company,
       coalesce(payment_type, 'UNKNOWN') AS payment_type,
       CASE WHEN pickup_community_area IS NULL THEN '** masked for privacy **' ELSE pa.community END AS pickup_area,
       CASE WHEN dropoff_community_area IS NULL THEN '** masked for privacy **' ELSE da.community END AS dropoff_area,
       coalesce(pt.namelsad10, pickup_census_tract, '** masked for privacy **') AS pickup_tract,
       coalesce(dt.namelsad10, dropoff_census_tract, '** masked for privacy **') AS dropoff_tract,
       pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude
FROM fact
LEFT JOIN areas pa ON pa.area_numbe = pickup_community_area
LEFT JOIN areas da ON da.area_numbe = dropoff_community_area
LEFT JOIN tracts pt ON pt.geoid10 = TRY_CAST(pickup_census_tract AS BIGINT)
LEFT JOIN tracts dt ON dt.geoid10 = TRY_CAST(dropoff_census_tract AS BIGINT)
