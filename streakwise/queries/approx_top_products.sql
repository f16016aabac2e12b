-- Products (NULL included) with at least one per cent of all current sales, with exact counts.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
counts AS (SELECT product_sold, count(*) AS sales FROM cur GROUP BY product_sold)
SELECT product_sold, sales FROM counts WHERE sales >= 0.01 * (SELECT count(*) FROM cur)
