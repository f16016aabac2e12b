-- Summary over current sales made before 2025-07-01.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
all_cur AS (SELECT * FROM cur),
kept AS (SELECT * FROM all_cur WHERE trans_date IS NOT NULL AND trans_date < TIMESTAMP '2025-07-01'),
totals AS (SELECT cust_id, product_sold, sum(units_sold) AS total FROM kept GROUP BY cust_id, product_sold),
best AS (
  SELECT cust_id, product_sold FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY cust_id)),
days AS (SELECT DISTINCT cust_id, CAST(trans_date AS DATE) AS d FROM kept),
marks AS (
  SELECT *, CASE WHEN d IS NOT NULL AND d - lag(d) OVER (PARTITION BY cust_id, d IS NULL ORDER BY d) = 1
                 THEN 0 ELSE 1 END AS opens
  FROM days),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY cust_id, d IS NULL ORDER BY d ROWS UNBOUNDED PRECEDING) AS run FROM marks),
sizes AS (SELECT cust_id, d IS NULL AS nul, run, min(d) AS run_start, max(d) AS run_end, count(*) AS n FROM runs GROUP BY ALL),
longest AS (SELECT cust_id, max(n) AS n FROM sizes GROUP BY cust_id)
SELECT lpad(CAST(k AS VARCHAR), 7, '0') AS customer_id,
       product_sold AS favourite_product, n AS longest_streak
FROM (SELECT coalesce(best.cust_id, longest.cust_id) AS k, product_sold, n
      FROM best FULL JOIN longest ON best.cust_id = longest.cust_id)
