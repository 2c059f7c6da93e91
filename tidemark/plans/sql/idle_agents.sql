-- Agents with no sale after 2026-11-30 (one calendar month before 2026-12-31).
SELECT a.* FROM sales_agents a
WHERE NOT EXISTS (SELECT 1 FROM agent_sales s WHERE s.sales_agent_id = a.sales_agent_id
                  AND s.sales_date > CAST(DATE '2026-12-31' - INTERVAL 1 MONTH AS DATE))
