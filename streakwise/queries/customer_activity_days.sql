-- First and last day, distinct active days and sales per customer.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
)
SELECT cust_id, min(CAST(trans_date AS DATE)) AS first_day, max(CAST(trans_date AS DATE)) AS last_day,
       count(DISTINCT CAST(trans_date AS DATE)) AS active_days, count(*) AS sales
FROM cur GROUP BY cust_id
