-- Prescribing cost per outward postcode and period over practices with an address.
WITH a AS (
  SELECT period, trim(practice) AS practice, max(trim(postcode_full)) AS pc FROM rx_addresses
  WHERE trim(postcode_full) <> 'N/A' AND trim(postcode_full) LIKE '% %' GROUP BY ALL),
p AS (SELECT trim(practice) AS practice, period, sum(act_cost) AS c FROM rx_prescribing GROUP BY ALL)
SELECT split_part(a.pc, ' ', 1) AS postcode, p.period, count(*) AS practices,
       CAST(sum(c) AS DECIMAL(20,2)) AS act_cost
FROM p JOIN a ON a.practice = p.practice AND a.period = p.period GROUP BY ALL
