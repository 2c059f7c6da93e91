-- Chained Fisher price and volume indices of prescribing over the products bought in neighbouring periods.
WITH bought AS (
  SELECT period, trim(bnf_code, ' ') AS product, CAST(sum(act_cost) AS DOUBLE) AS c, CAST(sum(quantity) AS DOUBLE) AS q
  FROM rx_prescribing WHERE act_cost IS NOT NULL AND quantity > 0 GROUP BY ALL),
periods AS (SELECT period, lag(period) OVER (ORDER BY period) AS old FROM (SELECT DISTINCT period FROM bought)),
sums AS (
  SELECT t.period, count(*) AS products, sum(t.c * s.q / t.q) AS a, sum(s.c) AS b, sum(t.c) AS c, sum(s.c * t.q / s.q) AS d
  FROM bought t JOIN periods p ON p.period = t.period JOIN bought s ON s.period = p.old AND s.product = t.product
  WHERE t.c > 0 AND s.c > 0 GROUP BY ALL),
factors AS (
  SELECT p.period, coalesce(products, 0) AS products, coalesce(sqrt(a * c / (b * d)), 1) AS price,
         coalesce(c / (b * sqrt(a * c / (b * d))), 1) AS volume
  FROM periods p LEFT JOIN sums USING (period))
SELECT period, products, 100 * product(price) OVER (ORDER BY period) AS price_index,
       100 * product(volume) OVER (ORDER BY period) AS volume_index
FROM factors
