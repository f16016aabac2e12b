-- Winners compared with each customer's maximum total (NULL totals tie only when all are NULL).
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
totals AS (SELECT cust_id, product_sold, sum(units_sold) AS total FROM cur GROUP BY cust_id, product_sold)
SELECT cust_id, product_sold AS favourite_product FROM totals
QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY cust_id)
