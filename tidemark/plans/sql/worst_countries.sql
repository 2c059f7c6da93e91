-- Ten country names with the lowest software sales in the 30 days before 2026-12-31.
WITH countries AS (
  SELECT CAST(regexp_extract(line, '^([0-9]+),', 1) AS BIGINT) AS country_id,
         CASE WHEN regexp_matches(line, '^[0-9]+,''')
              THEN replace(regexp_extract(line, '^[0-9]+,''((?:[^'']|'''')*)''', 1), '''''', '''')
              ELSE nullif(regexp_extract(line, '^[0-9]+,([^,]*)', 1), '') END AS country_name
  FROM landed_lines WHERE file_url = 'file:///uploads/reference/country.csv')
SELECT c.country_name, CAST(sum(s.software_sales) AS DECIMAL(20,2)) AS software_sales,
       count(*) AS number_of_sales
FROM agent_sales s
JOIN sales_agents a ON a.sales_agent_id = s.sales_agent_id
JOIN sales_territories t ON t.sales_territory_id = a.sales_territory_id
JOIN countries c ON c.country_id = t.country_id
WHERE s.sales_date > DATE '2026-12-31' - 30
GROUP BY c.country_name
ORDER BY software_sales, c.country_name
LIMIT 10
