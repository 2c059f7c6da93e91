-- Ten agents with the highest software sales in the 30 days before 2026-12-31.
SELECT sales_agent_id, CAST(sum(software_sales) AS DECIMAL(20,2)) AS software_sales,
       count(*) AS number_of_sales
FROM agent_sales
WHERE sales_date > DATE '2026-12-31' - 30
GROUP BY sales_agent_id
ORDER BY software_sales DESC, sales_agent_id
LIMIT 10
