-- Software and services totals per country of the country file, zero when none.
WITH countries AS (
  SELECT CAST(regexp_extract(line, '^([0-9]+),', 1) AS BIGINT) AS country_id,
         CASE WHEN regexp_matches(line, '^[0-9]+,''')
              THEN replace(regexp_extract(line, '^[0-9]+,''((?:[^'']|'''')*)''', 1), '''''', '''')
              ELSE nullif(regexp_extract(line, '^[0-9]+,([^,]*)', 1), '') END AS country_name
  FROM landed_lines WHERE file_url = 'file:///uploads/reference/country.csv'),
sold AS (
  SELECT t.country_id, count(*) AS n, sum(s.software_sales) AS sw, sum(s.services_sales) AS sv
  FROM agent_sales s
  JOIN sales_agents a ON a.sales_agent_id = s.sales_agent_id
  JOIN sales_territories t ON t.sales_territory_id = a.sales_territory_id
  GROUP BY t.country_id)
SELECT c.country_id, c.country_name, coalesce(n, 0) AS sales_rows,
       CAST(coalesce(sw, 0) AS DECIMAL(20,2)) AS software_sales,
       CAST(coalesce(sv, 0) AS DECIMAL(20,2)) AS services_sales
FROM countries c LEFT JOIN sold USING (country_id)
