-- Chemical codes whose trimmed name differs from the previous period it appeared in.
WITH n AS (SELECT trim(chem_sub) AS chem_sub, period, max(trim(chemical_name)) AS name
           FROM rx_chemicals WHERE chemical_name IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(name) OVER (PARTITION BY chem_sub ORDER BY period) AS old_name FROM n)
SELECT chem_sub, period, old_name, name AS new_name FROM l
WHERE old_name IS NOT NULL AND old_name <> name
