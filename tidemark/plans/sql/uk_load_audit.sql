-- Rows read, loaded and dropped (no address that month) per period.
WITH snapshot AS (
  SELECT DISTINCT trim(practice) AS practice, period FROM rx_addresses
  WHERE trim(postcode_full) <> 'N/A' AND trim(postcode_full) LIKE '% %'),
flagged AS (
  SELECT p.period, EXISTS (SELECT 1 FROM snapshot s WHERE s.practice = trim(p.practice)
                           AND s.period = p.period) AS has_address
  FROM rx_prescribing p)
SELECT period, count(*) AS rows_read, count(*) FILTER (WHERE has_address) AS rows_loaded,
       count(*) FILTER (WHERE NOT has_address) AS rows_dropped
FROM flagged GROUP BY period
