-- Share of trips with a masked pickup or dropoff tract, per month of trip start.
SELECT CAST(date_trunc('month', strptime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS trip_month,
       count(*) AS trips,
       count(*) FILTER (WHERE pickup_census_tract IS NULL) AS masked_pickup,
       count(*) FILTER (WHERE dropoff_census_tract IS NULL) AS masked_dropoff,
       (count(*) FILTER (WHERE pickup_census_tract IS NULL OR dropoff_census_tract IS NULL)) / count(*) AS masked_share
FROM cab_trips GROUP BY 1
