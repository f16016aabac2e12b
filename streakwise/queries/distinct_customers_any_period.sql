-- The exact number of different customers per period and product, which the sketches estimate.
WITH periods (period_start, period_end) AS (
  VALUES (DATE '2024-02-01', DATE '2024-02-29'), (DATE '2024-11-15', DATE '2025-02-14'), (DATE '2024-01-01', DATE '2025-12-31')),
cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1)
SELECT period_start, period_end, product_sold, count(DISTINCT cust_id) AS customers
FROM cur JOIN periods ON CAST(trans_date AS DATE) BETWEEN period_start AND period_end
WHERE cust_id IS NOT NULL AND product_sold IS NOT NULL
GROUP BY ALL
