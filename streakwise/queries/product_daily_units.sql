-- Units, sales and distinct customers per sale day and product.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT CAST(trans_date AS DATE) AS day, product_sold, CAST(sum(units_sold) AS BIGINT) AS units,
       count(*) AS sales, count(DISTINCT cust_id) AS customers
FROM cur WHERE trans_date IS NOT NULL GROUP BY ALL
