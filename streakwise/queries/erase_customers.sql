-- Rows of customer 9900001 in each table; of other scripts' digits only full-width ones are read here.
WITH lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS txt FROM till_lines),
heads AS (SELECT file_name, txt AS header FROM lines WHERE line_no = 1),
till AS (
  SELECT CASE WHEN l.line_no > 1 AND l.txt <> '' AND l.txt <> h.header
              THEN string_split(l.txt, '|')[coalesce(list_position(string_split(h.header, '|'), 'custId'), 0)] END AS cust
  FROM lines l LEFT JOIN heads h USING (file_name)),
texts AS (
  SELECT 'till_lines' AS table_name, cust FROM till
  UNION ALL SELECT 'served_customers', customer_id FROM served_customers),
latest AS (SELECT trans_id, arg_max(coalesce(cust_id, -1), extracted_at) AS cust FROM tx_extract GROUP BY trans_id),
gone AS (
  SELECT table_name,
         coalesce(regexp_full_match(translate(regexp_replace(cust, '^\s+|\s+$', '', 'g'), '０１２３４５６７８９', '0123456789'),
                                    '0*9900001'), false) AS gone
  FROM texts
  UNION ALL
  SELECT 'tx_extract', coalesce(x.cust_id = 9900001, false) OR l.cust = 9900001
  FROM tx_extract x JOIN latest l USING (trans_id))
SELECT table_name, count(*) FILTER (gone) AS rows_removed, count(*) FILTER (NOT gone) AS rows_kept
FROM gone GROUP BY table_name
