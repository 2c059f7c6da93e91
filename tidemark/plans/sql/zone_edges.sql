-- Ring edges of each zone shape: part, ring (0 outer), sequence, endpoints.
WITH zw AS (
  SELECT location_id, borough, zone_name, service_zone,
         regexp_replace(regexp_replace(trim(polygon_wkt), '\s*([(),])\s*', '\1', 'g'), '\s+', ' ', 'g') AS w
  FROM taxi_zones WHERE polygon_wkt IS NOT NULL),
zb AS (
  SELECT *, CASE WHEN starts_with(w, 'POLYGON(') THEN regexp_extract(w, '^POLYGON\(\((.*)\)\)$', 1)
                 WHEN starts_with(w, 'MULTIPOLYGON(') THEN regexp_extract(w, '^MULTIPOLYGON\(\(\((.*)\)\)\)$', 1)
            END AS body
  FROM zw),
zp AS (SELECT location_id, unnest(generate_series(1, len(string_split(body, ')),((')))) AS part,
             string_split(body, ')),((') AS parts FROM zb WHERE body IS NOT NULL),
zr AS (SELECT location_id, part, unnest(generate_series(0, len(string_split(parts[part], '),(')) - 1)) AS ring,
             string_split(parts[part], '),(') AS rings FROM zp),
zv AS (SELECT location_id, part, ring, string_split(rings[ring + 1], ',') AS pts FROM zr),
valid AS (
  SELECT location_id FROM zv
  GROUP BY location_id
  HAVING bool_and(list_bool_and(list_transform(pts, lambda x: regexp_full_match(x, '[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)? [-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?'))))),
zvv AS (SELECT zv.* FROM zv JOIN valid USING (location_id)),
edges AS (
  SELECT location_id, part, ring, seq,
         CAST(split_part(pts[seq], ' ', 1) AS DOUBLE) AS x1, CAST(split_part(pts[seq], ' ', 2) AS DOUBLE) AS y1,
         CAST(split_part(pts[seq + 1], ' ', 1) AS DOUBLE) AS x2, CAST(split_part(pts[seq + 1], ' ', 2) AS DOUBLE) AS y2
  FROM (SELECT *, unnest(generate_series(1, len(pts) - 1)) AS seq FROM zvv)),
boxes AS (
  SELECT location_id, min(least(x1, x2)) AS min_x, min(least(y1, y2)) AS min_y,
         max(greatest(x1, x2)) AS max_x, max(greatest(y1, y2)) AS max_y
  FROM edges GROUP BY location_id)
SELECT CAST(location_id AS INTEGER) AS location_id, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring, CAST(seq AS INTEGER) AS seq, x1, y1, x2, y2 FROM edges
