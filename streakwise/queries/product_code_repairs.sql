-- Each product text of the till files that is no known code, compared with every known code.
WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1),
codes AS (SELECT DISTINCT product_sold AS code FROM cur WHERE product_sold IS NOT NULL),
lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS txt FROM till_lines),
heads AS (SELECT file_name, txt AS header FROM lines WHERE line_no = 1),
products AS (
  SELECT nullif(string_split(txt, '|')[coalesce(list_position(string_split(header, '|'), 'productSold'), 0)], '') AS product
  FROM lines JOIN heads USING (file_name)
  WHERE line_no > 1 AND txt <> '' AND txt <> header),
texts AS (
  SELECT product, count(*) AS till_rows, upper(string_split(ltrim(product, ' '), ' ')[1]) AS core
  FROM products WHERE product IS NOT NULL AND product NOT IN (SELECT code FROM codes) GROUP BY product),
near AS (
  SELECT product, code, levenshtein(core, upper(code)) AS n FROM texts, codes
  QUALIFY n = min(n) OVER (PARTITION BY product) AND n <= 2),
best AS (SELECT product, any_value(n) AS distance, CASE WHEN count(*) = 1 THEN any_value(code) END AS repaired_product FROM near GROUP BY product)
SELECT product, repaired_product, CAST(distance AS INTEGER) AS distance, till_rows FROM texts LEFT JOIN best USING (product)
