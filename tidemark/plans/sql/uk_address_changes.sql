-- Practices whose upper-cased postcode changes between consecutive snapshot periods.
WITH s AS (
  SELECT trim(practice) AS practice, period, upper(max(trim(postcode_full))) AS pc FROM rx_addresses
  WHERE trim(postcode_full) <> 'N/A' AND trim(postcode_full) LIKE '% %' GROUP BY ALL),
l AS (SELECT *, lag(period) OVER w AS previous_period, lag(pc) OVER w AS old_postcode
      FROM s WINDOW w AS (PARTITION BY practice ORDER BY period))
SELECT practice, period, previous_period, old_postcode, pc AS new_postcode FROM l
WHERE previous_period IS NOT NULL AND old_postcode <> pc
