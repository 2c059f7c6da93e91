-- Commission per agent and calendar month, exact to four decimals.
SELECT sales_agent_id, CAST(date_trunc('month', sales_date) AS DATE) AS sales_month,
       count(*) AS number_of_sales,
       CAST(sum(software_sales + services_sales) AS DECIMAL(22,2)) AS sales_total,
       CAST(sum((software_sales + services_sales) * sales_commission_percent / 100.0) AS DECIMAL(24,4)) AS commission
FROM agent_sales GROUP BY ALL
