-- Rank = 1 + number of distinct greater totals; NULL totals after all numbers.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
totals AS (SELECT cust_id, product_sold, CAST(sum(units_sold) AS BIGINT) AS total_units FROM cur GROUP BY ALL)
SELECT cust_id, product_sold, total_units,
       CAST(dense_rank() OVER (PARTITION BY cust_id ORDER BY total_units DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
