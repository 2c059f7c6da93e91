-- Chemical of each distinct BNF code: 9-character match, else 4-character, else no data.
WITH codes AS (
  SELECT DISTINCT trim(chem_sub) AS chem_sub FROM rx_chemicals
  WHERE chemical_name IS NOT NULL AND length(trim(chemical_name)) <= 40),
b AS (SELECT DISTINCT trim(bnf_code) AS bnf_code FROM rx_prescribing)
SELECT b.bnf_code, coalesce(c9.chem_sub, c4.chem_sub, '*NO_DATA*') AS chem_sub,
       CAST(CASE WHEN c9.chem_sub IS NOT NULL THEN 9 WHEN c4.chem_sub IS NOT NULL THEN 4 ELSE 0 END AS INTEGER) AS match_length
FROM b
LEFT JOIN codes c9 ON length(c9.chem_sub) > 4 AND c9.chem_sub = left(b.bnf_code, 9)
LEFT JOIN codes c4 ON length(c4.chem_sub) = 4 AND c4.chem_sub = left(b.bnf_code, 4)
