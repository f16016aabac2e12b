-- Longest streak of every spelling of customer number 9900001.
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
src AS (
  SELECT * FROM parsed
  WHERE regexp_matches(trim(customer_id, ' '), '^[0-9]+$')
    AND regexp_replace(trim(customer_id, ' '), '^0+', '') = '9900001'),
totals AS (SELECT customer_id, product, sum(units) AS total FROM src GROUP BY ALL),
best AS (
  SELECT customer_id, product FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY customer_id)),
days AS (SELECT DISTINCT customer_id, transaction_date AS d FROM src),
marks AS (
  SELECT *, CASE WHEN d IS NOT NULL AND d - lag(d) OVER (PARTITION BY customer_id, d IS NULL ORDER BY d) = 1
                 THEN 0 ELSE 1 END AS opens
  FROM days),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id, d IS NULL ORDER BY d ROWS UNBOUNDED PRECEDING) AS run FROM marks),
sizes AS (SELECT customer_id, d IS NULL AS nul, run, count(*) AS n FROM runs GROUP BY ALL),
longest AS (SELECT customer_id, max(n) AS n FROM sizes GROUP BY customer_id)
SELECT customer_id, n AS longest_streak FROM longest
