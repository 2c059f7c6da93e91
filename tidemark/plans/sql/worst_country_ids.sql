-- Ten country ids with the lowest software sales in the 30 days before 2026-12-31.
SELECT t.country_id, CAST(sum(s.software_sales) AS DECIMAL(20,2)) AS software_sales,
       count(*) AS number_of_sales
FROM agent_sales s
JOIN sales_agents a ON a.sales_agent_id = s.sales_agent_id
JOIN sales_territories t ON t.sales_territory_id = a.sales_territory_id
WHERE s.sales_date > DATE '2026-12-31' - 30
GROUP BY t.country_id
ORDER BY software_sales, t.country_id
LIMIT 10
