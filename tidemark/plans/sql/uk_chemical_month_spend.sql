-- Prescribing cost per chemical (9-, then 4-character prefix match) and period.
WITH codes AS (
  SELECT DISTINCT trim(chem_sub) AS chem_sub FROM rx_chemicals
  WHERE chemical_name IS NOT NULL AND length(trim(chemical_name)) BETWEEN 1 AND 40),
matched AS (
  SELECT p.*, coalesce(c9.chem_sub, c4.chem_sub, '*NO_DATA*') AS chem
  FROM rx_prescribing p
  LEFT JOIN codes c9 ON length(c9.chem_sub) > 4 AND c9.chem_sub = left(trim(p.bnf_code), 9)
  LEFT JOIN codes c4 ON length(c4.chem_sub) = 4 AND c4.chem_sub = left(trim(p.bnf_code), 4))
SELECT chem AS chem_sub, period, sum(items) AS items, CAST(sum(act_cost) AS DECIMAL(20,2)) AS act_cost
FROM matched GROUP BY ALL
