-- Territories whose country id is not in the country file, with their agent counts.
WITH countries AS (
  SELECT CAST(regexp_extract(line, '^([0-9]+),', 1) AS BIGINT) AS country_id,
         CASE WHEN regexp_matches(line, '^[0-9]+,''')
              THEN replace(regexp_extract(line, '^[0-9]+,''((?:[^'']|'''')*)''', 1), '''''', '''')
              ELSE nullif(regexp_extract(line, '^[0-9]+,([^,]*)', 1), '') END AS country_name
  FROM landed_lines WHERE file_url = 'file:///uploads/reference/country.csv')
SELECT t.sales_territory_id, t.country_id,
       (SELECT count(*) FROM sales_agents a WHERE a.sales_territory_id = t.sales_territory_id) AS agents
FROM sales_territories t
WHERE t.country_id NOT IN (SELECT country_id FROM countries WHERE country_id IS NOT NULL)
