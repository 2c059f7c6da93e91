-- Trips whose delivery-2 winner differs from the delivery-1 winner in tips or total text.
WITH w AS (
  SELECT * FROM (
    SELECT trip_id, batch_no, tips, trip_total, row_number() OVER (PARTITION BY batch_no, trip_id
             ORDER BY trip_total DESC NULLS LAST, tips DESC NULLS LAST) AS rn
    FROM cab_trips) WHERE rn = 1)
SELECT a.trip_id, CASE WHEN regexp_matches(a.tips, '^\$?[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(a.tips, '$', '') AS DECIMAL(9,2)) END AS tips_1, CASE WHEN regexp_matches(b.tips, '^\$?[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(b.tips, '$', '') AS DECIMAL(9,2)) END AS tips_2,
       CASE WHEN regexp_matches(a.trip_total, '^\$?[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(a.trip_total, '$', '') AS DECIMAL(9,2)) END AS trip_total_1, CASE WHEN regexp_matches(b.trip_total, '^\$?[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(b.trip_total, '$', '') AS DECIMAL(9,2)) END AS trip_total_2
FROM w a JOIN w b ON a.trip_id = b.trip_id AND a.batch_no = 1 AND b.batch_no = 2
WHERE a.tips IS DISTINCT FROM b.tips OR a.trip_total IS DISTINCT FROM b.trip_total
