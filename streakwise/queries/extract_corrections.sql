-- Sales with several extract times, with their first and latest units and product.
WITH firsts AS (
  SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at) = 1),
lasts AS (
  SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1),
counts AS (SELECT trans_id, count(DISTINCT extracted_at) AS versions FROM tx_extract GROUP BY trans_id)
SELECT c.trans_id, c.versions, f.extracted_at AS first_extracted_at, l.extracted_at AS last_extracted_at,
       f.units_sold AS first_units, l.units_sold AS last_units,
       f.product_sold AS first_product, l.product_sold AS last_product
FROM counts c JOIN firsts f USING (trans_id) JOIN lasts l USING (trans_id)
WHERE c.versions > 1
