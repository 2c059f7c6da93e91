-- Prescribing volume and cost per trimmed practice and period.
SELECT trim(practice) AS practice, period, count(*) AS rows, sum(items) AS items,
       CAST(sum(nic) AS DECIMAL(20,2)) AS nic, CAST(sum(act_cost) AS DECIMAL(20,2)) AS act_cost
FROM rx_prescribing GROUP BY ALL
