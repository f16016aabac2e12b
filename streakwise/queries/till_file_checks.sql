-- Per-file validation counts.
WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM till_lines),
heads AS (SELECT file_name, txt AS header FROM lines WHERE line_no = 1),
marked AS (
  SELECT l.*, h.header,
         l.line_no > 1 AND l.txt <> '' AND l.txt <> h.header AS is_data,
         len(string_split(l.txt, '|')) AS nf, len(string_split(h.header, '|')) AS nh
  FROM lines l LEFT JOIN heads h USING (file_name))
SELECT file_name,
       strptime(regexp_extract(file_name, 'transactions_([0-9]{8})', 1), '%Y%m%d')::DATE AS business_date,
       count(*) AS lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE txt = '') AS empty_lines,
       count(*) FILTER (WHERE line_no > 1 AND txt = header) AS extra_headers,
       count(*) FILTER (WHERE is_data AND nf < nh) AS short_lines,
       count(*) FILTER (WHERE is_data AND nf > nh) AS long_lines,
       bool_or(line LIKE '%' || chr(13)) AS crlf
FROM marked GROUP BY file_name
