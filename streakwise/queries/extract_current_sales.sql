-- Each sale's latest extracted version.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT trans_id, cust_id, trans_date, product_sold, units_sold, extracted_at FROM cur
