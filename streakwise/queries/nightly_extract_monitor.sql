-- What each night's extract delivered, with alerts for missing or unusual nights.
WITH r AS (
  SELECT *, CAST(extracted_at AS DATE) AS d,
         min(CAST(extracted_at AS DATE)) OVER (PARTITION BY trans_id) AS first_d
  FROM tx_extract),
nights AS (
  SELECT d, count(*) AS rows_read, count(*) - count(DISTINCT (trans_id, extracted_at)) AS copies,
         count(DISTINCT trans_id) FILTER (d = first_d) AS new_sales,
         count(DISTINCT trans_id) FILTER (d > first_d) AS changed_sales,
         count(*) FILTER (cust_id IS NULL OR trans_date IS NULL OR product_sold IS NULL OR units_sold IS NULL) AS incomplete_rows
  FROM r GROUP BY d),
days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM nights),
filled AS (
  SELECT d, coalesce(rows_read, 0) AS rows_read, coalesce(copies, 0) AS copies, coalesce(new_sales, 0) AS new_sales,
         coalesce(changed_sales, 0) AS changed_sales, coalesce(incomplete_rows, 0) AS incomplete_rows
  FROM days LEFT JOIN nights USING (d)),
weeks AS (
  SELECT *, row_number() OVER (ORDER BY d) AS n,
         sum(rows_read) OVER (ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week
  FROM filled)
SELECT d AS extract_day, rows_read, copies, new_sales, changed_sales, incomplete_rows,
       rows_read = 0 OR (n > 7 AND (rows_read * 14 < week OR rows_read * 7 > week * 2)) AS alert
FROM weeks
