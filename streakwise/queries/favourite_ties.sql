-- Customers with several winning products, and the winners' common total.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
totals AS (SELECT cust_id, product_sold, sum(units_sold) AS total FROM cur GROUP BY ALL),
best AS (
  SELECT cust_id, product_sold, total FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY cust_id))
SELECT cust_id, count(*) AS favourites, CAST(max(total) AS BIGINT) AS top_total
FROM best GROUP BY cust_id HAVING count(*) > 1
