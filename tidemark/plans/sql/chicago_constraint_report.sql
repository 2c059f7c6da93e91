-- Violations of the trip fact's declared constraints over all raw rows, one row per rule.
WITH bad AS (
  SELECT *, (
    (fare IS NOT NULL AND fare <> '' AND NOT regexp_matches(fare, '^\$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) OR
    (tips IS NOT NULL AND tips <> '' AND NOT regexp_matches(tips, '^\$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) OR
    (tolls IS NOT NULL AND tolls <> '' AND NOT regexp_matches(tolls, '^\$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) OR
    (extras IS NOT NULL AND extras <> '' AND NOT regexp_matches(extras, '^\$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')) OR
    (trip_total IS NOT NULL AND trip_total <> '' AND NOT regexp_matches(trip_total, '^\$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'))
  ) AS bad_money,
  (pickup_census_tract IS NOT NULL AND coalesce(TRY_CAST(pickup_census_tract AS BIGINT) NOT IN
      (SELECT geoid10 FROM census_tracts), true)) OR
  (dropoff_census_tract IS NOT NULL AND coalesce(TRY_CAST(dropoff_census_tract AS BIGINT) NOT IN
      (SELECT geoid10 FROM census_tracts), true)) AS unknown_tract
  FROM cab_trips),
dups AS (SELECT trip_id, count(*) AS n FROM cab_trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)
SELECT * FROM (VALUES
  ('null_trip_id', (SELECT count(*) FROM cab_trips WHERE trip_id IS NULL)),
  ('null_taxi_id', (SELECT count(*) FROM cab_trips WHERE taxi_id IS NULL)),
  ('width_trip_id', (SELECT count(*) FROM cab_trips WHERE length(trip_id) > 40)),
  ('bad_money', (SELECT count(*) FROM bad WHERE bad_money)),
  ('duplicate_trip_id', (SELECT coalesce(sum(n), 0) FROM dups)),
  ('unknown_tract', (SELECT count(*) FROM bad WHERE unknown_tract))
) AS r(rule, n_rows)
