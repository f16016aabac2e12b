-- The smallest product text among each customer's winners, NULL product last.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
totals AS (SELECT cust_id, product_sold, sum(units_sold) AS total FROM cur GROUP BY cust_id, product_sold),
winners AS (
  SELECT cust_id, product_sold FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY cust_id))
SELECT cust_id, favourite_product FROM (
  SELECT cust_id, product_sold AS favourite_product,
         row_number() OVER (PARTITION BY cust_id ORDER BY product_sold ASC NULLS LAST) AS pick
  FROM winners) WHERE pick = 1
