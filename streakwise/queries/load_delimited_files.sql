-- Every header field of every till file with the first type that reads all its values.
WITH lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS txt FROM till_lines),
heads AS (SELECT file_name, txt AS header, string_split(txt, '|') AS names FROM lines WHERE line_no = 1),
fields AS (SELECT file_name, names, generate_subscripts(names, 1) AS position FROM heads),
data AS (
  SELECT l.file_name, string_split(l.txt, '|') AS f FROM lines l JOIN heads h USING (file_name)
  WHERE l.line_no > 1 AND l.txt <> '' AND l.txt <> h.header),
vals AS (
  SELECT fields.file_name, position, names[position] AS column_name, nullif(f[position], '') AS v
  FROM fields LEFT JOIN data ON data.file_name = fields.file_name)
SELECT file_name, CAST(position AS INTEGER) AS position, column_name,
       CASE WHEN count(v) = 0 THEN 'STRING'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL OR v IS NULL) THEN 'BIGINT'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'DOUBLE'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL OR v IS NULL) THEN 'DATE'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                          AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL OR v IS NULL) THEN 'TIMESTAMP'
            ELSE 'STRING' END AS data_type,
       count(v) AS filled
FROM vals GROUP BY ALL
