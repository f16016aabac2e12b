-- Per store folder and business day of the file: files, rows, units, customers, late rows.
WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM till_lines),
heads AS (SELECT file_name, txt AS header FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.line, l.txt, h.header,
         string_split(l.txt, '|') AS f, string_split(h.header, '|') AS n
  FROM lines l JOIN heads h USING (file_name)
  WHERE l.line_no > 1 AND l.txt <> '' AND l.txt <> h.header),
bound AS (
  SELECT file_name, line_no, line, txt, f, n,
         nullif(f[coalesce(list_position(n, 'custId'), 0)], '') AS cust,
         nullif(f[coalesce(list_position(n, 'transactionDate'), 0)], '') AS dte,
         nullif(f[coalesce(list_position(n, 'productSold'), 0)], '') AS prod,
         nullif(f[coalesce(list_position(n, 'unitsSold'), 0)], '') AS unt
  FROM data),
parsed AS (
  SELECT file_name, line_no, cust AS customer_id,
         TRY_CAST(nullif(regexp_extract(regexp_replace(dte, '^\s+|\s+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$', 1), '') AS DATE) AS transaction_date,
         prod AS product,
         TRY_CAST(nullif(regexp_extract(regexp_replace(unt, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1), '') AS INTEGER) AS units
  FROM bound),
keyed AS (
  SELECT upper(nullif(regexp_extract(file_name, '(^|/)([sS][0-9]+)/', 2), '')) AS store,
         strptime(regexp_extract(file_name, 'transactions_([0-9]{8})', 1), '%Y%m%d')::DATE AS business_date,
         file_name, customer_id, units, transaction_date
  FROM parsed),
files AS (
  SELECT upper(nullif(regexp_extract(file_name, '(^|/)([sS][0-9]+)/', 2), '')) AS store,
         strptime(regexp_extract(file_name, 'transactions_([0-9]{8})', 1), '%Y%m%d')::DATE AS business_date,
         count(*) AS files
  FROM heads GROUP BY ALL),
sold AS (
  SELECT store, business_date, count(*) AS sales, CAST(sum(units) AS BIGINT) AS units,
         count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE transaction_date < business_date) AS late_rows
  FROM keyed GROUP BY ALL)
SELECT f.store, f.business_date, files, coalesce(sales, 0) AS sales, units,
       coalesce(customers, 0) AS customers, coalesce(late_rows, 0) AS late_rows
FROM files f LEFT JOIN sold s
  ON f.store IS NOT DISTINCT FROM s.store AND f.business_date IS NOT DISTINCT FROM s.business_date
