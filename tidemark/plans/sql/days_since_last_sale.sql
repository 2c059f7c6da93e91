-- Agents idle for more than 30 days before 2026-12-31; never sold counts 9999.
SELECT * FROM (
  SELECT a.sales_agent_id,
         CAST(coalesce(DATE '2026-12-31' - max(s.sales_date), 9999) AS INTEGER) AS days_since_last_sale
  FROM sales_agents a LEFT JOIN agent_sales s ON s.sales_agent_id = a.sales_agent_id
  GROUP BY a.sales_agent_id) d
WHERE days_since_last_sale > 30
ORDER BY days_since_last_sale DESC, sales_agent_id
