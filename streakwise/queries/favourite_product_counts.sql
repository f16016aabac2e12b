-- Customers per favourite product, NULL customers left out.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
totals AS (SELECT cust_id, product_sold, sum(units_sold) AS total FROM cur GROUP BY ALL),
best AS (
  SELECT cust_id, product_sold FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY cust_id))
SELECT product_sold AS favourite_product, count(DISTINCT cust_id) AS customers
FROM best WHERE cust_id IS NOT NULL GROUP BY product_sold
