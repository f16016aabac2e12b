-- Distinct headers with their field and file counts.
SELECT regexp_replace(line, '\r$', '') AS header,
       CAST(len(string_split(regexp_replace(line, '\r$', ''), '|')) AS INTEGER) AS fields,
       count(*) AS files
FROM till_lines WHERE line_no = 1 GROUP BY 1, 2
