-- Per first-purchase month, the customers who bought in each month since.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
months AS (
  SELECT DISTINCT cust_id, CAST(date_trunc('month', trans_date) AS DATE) AS m
  FROM cur WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL),
firsts AS (SELECT cust_id, min(m) AS cohort FROM months GROUP BY cust_id),
grid AS (
  SELECT cohort, CAST(unnest(generate_series(cohort, (SELECT max(m) FROM months), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT DISTINCT cohort FROM firsts))
SELECT g.cohort, CAST(datediff('month', g.cohort, g.m) AS INTEGER) AS months_since, count(months.cust_id) AS customers
FROM grid g JOIN firsts f USING (cohort) LEFT JOIN months ON months.cust_id = f.cust_id AND months.m = g.m
GROUP BY ALL
