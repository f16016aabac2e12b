-- Pairs of products in one customer's purchases of one day, with their lift.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
items AS (
  SELECT DISTINCT cust_id, CAST(trans_date AS DATE) AS d, product_sold AS p
  FROM cur WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL AND product_sold IS NOT NULL),
n AS (SELECT count(DISTINCT (cust_id, d)) AS n FROM items),
each_product AS (SELECT p, count(*) AS c FROM items GROUP BY p),
pairs AS (
  SELECT a.p AS pa, b.p AS pb, count(*) AS c
  FROM items a JOIN items b ON a.cust_id = b.cust_id AND a.d = b.d AND a.p < b.p GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, pairs.c AS baskets, x.c AS baskets_a, y.c AS baskets_b,
       CAST(pairs.c AS DOUBLE) * n / (CAST(x.c AS DOUBLE) * y.c) AS lift
FROM pairs JOIN each_product x ON x.p = pa JOIN each_product y ON y.p = pb, n
