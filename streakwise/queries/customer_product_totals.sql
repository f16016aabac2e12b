-- Total units and number of sales per customer and product over current sales.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT cust_id, product_sold, CAST(sum(units_sold) AS BIGINT) AS total_units, count(*) AS sales
FROM cur GROUP BY cust_id, product_sold
