-- Whole-history customer-and-product totals on every current sale.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT trans_id, cust_id, product_sold, units_sold,
       CAST(sum(units_sold) OVER (PARTITION BY cust_id, product_sold) AS BIGINT) AS total_units
FROM cur
