-- Distinct buying customers and sales per sale day.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT CAST(trans_date AS DATE) AS day, count(DISTINCT cust_id) AS customers, count(*) AS sales
FROM cur WHERE trans_date IS NOT NULL GROUP BY ALL
