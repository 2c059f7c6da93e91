-- Violations of the prescribing fact's declared constraints, one row per rule.
WITH t AS (
  SELECT nullif(trim(sha), '') AS sha, nullif(trim(pct), '') AS pct,
         nullif(trim(practice), '') AS practice, nullif(trim(bnf_code), '') AS bnf_code,
         nullif(trim(bnf_name), '') AS bnf_name, period
  FROM rx_prescribing),
snap AS (
  SELECT DISTINCT trim(practice) AS practice, period FROM rx_addresses
  WHERE trim(postcode_full) <> 'N/A' AND trim(postcode_full) LIKE '% %')
SELECT * FROM (VALUES
  ('not_null_sha', (SELECT count(*) FROM t WHERE sha IS NULL)),
  ('not_null_pct', (SELECT count(*) FROM t WHERE pct IS NULL)),
  ('not_null_practice', (SELECT count(*) FROM t WHERE practice IS NULL)),
  ('not_null_bnf_code', (SELECT count(*) FROM t WHERE bnf_code IS NULL)),
  ('width_sha', (SELECT count(*) FROM t WHERE length(sha) > 3)),
  ('width_pct', (SELECT count(*) FROM t WHERE length(pct) > 3)),
  ('width_practice', (SELECT count(*) FROM t WHERE length(practice) > 6)),
  ('width_bnf_code', (SELECT count(*) FROM t WHERE length(bnf_code) > 15)),
  ('width_bnf_name', (SELECT count(*) FROM t WHERE length(bnf_name) > 60)),
  ('fk_practice_address', (SELECT count(*) FROM t WHERE NOT EXISTS (
      SELECT 1 FROM snap s WHERE s.practice = t.practice AND s.period = t.period)))
) AS r(rule, n_rows)
