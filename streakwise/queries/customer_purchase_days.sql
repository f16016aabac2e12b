-- Distinct purchase days per customer with the number of sales that day.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT cust_id, CAST(trans_date AS DATE) AS day, count(*) AS sales FROM cur GROUP BY ALL
