-- Prescribing rows per period whose practice has no address that month.
WITH snapshot AS (
  SELECT DISTINCT trim(practice) AS practice, period FROM rx_addresses
  WHERE trim(postcode_full) <> 'N/A' AND trim(postcode_full) LIKE '% %')
SELECT p.period, count(*) AS dropped_rows, CAST(sum(act_cost) AS DECIMAL(20,2)) AS dropped_act_cost
FROM rx_prescribing p
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.practice = trim(p.practice) AND s.period = p.period)
GROUP BY p.period
