-- Every as-of day from the first to the last extract day, recomputed from scratch:
-- rows extracted up to that day, latest version per sale, then the summary.
WITH bounds AS (SELECT min(CAST(extracted_at AS DATE)) AS lo, max(CAST(extracted_at AS DATE)) AS hi FROM tx_extract),
as_of_days AS (SELECT CAST(d AS DATE) AS as_of FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
cur AS (
  SELECT a.as_of, t.* FROM as_of_days a JOIN tx_extract t ON CAST(t.extracted_at AS DATE) <= a.as_of
  QUALIFY row_number() OVER (PARTITION BY a.as_of, t.trans_id ORDER BY t.extracted_at DESC) = 1
),
totals AS (SELECT as_of, cust_id, product_sold, sum(units_sold) AS total FROM cur GROUP BY ALL),
best AS (
  SELECT as_of, cust_id, product_sold FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY as_of, cust_id)),
days AS (SELECT DISTINCT as_of, cust_id, CAST(trans_date AS DATE) AS d FROM cur),
marks AS (
  SELECT *, CASE WHEN d IS NOT NULL AND d - lag(d) OVER (PARTITION BY as_of, cust_id, d IS NULL ORDER BY d) = 1
                 THEN 0 ELSE 1 END AS opens
  FROM days),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY as_of, cust_id, d IS NULL ORDER BY d ROWS UNBOUNDED PRECEDING) AS run FROM marks),
sizes AS (SELECT as_of, cust_id, d IS NULL AS nul, run, count(*) AS n FROM runs GROUP BY ALL),
longest AS (SELECT as_of, cust_id, max(n) AS n FROM sizes GROUP BY ALL)
SELECT a AS as_of,
       lpad(CAST(k AS VARCHAR), 7, '0') AS customer_id,
       product_sold AS favourite_product, n AS longest_streak
FROM (SELECT coalesce(best.as_of, longest.as_of) AS a, coalesce(best.cust_id, longest.cust_id) AS k, best.product_sold, longest.n
      FROM best FULL JOIN longest ON best.as_of = longest.as_of AND best.cust_id = longest.cust_id)
