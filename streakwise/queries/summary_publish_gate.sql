-- The checks that a fresh summary must pass before it replaces the served table: at most 5% of the items at fault.
WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1),
totals AS (SELECT cust_id, product_sold, sum(units_sold) AS total FROM cur GROUP BY ALL),
best AS (SELECT cust_id, product_sold FROM totals QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY cust_id)),
-- Every customer has a streak, so only the NULL customer's rows lack a value beside NULL products.
fresh AS (
  SELECT cust_id, lpad(CAST(cust_id AS VARCHAR), CAST(greatest(7, length(CAST(cust_id AS VARCHAR))) AS INTEGER), '0') AS id, product_sold FROM best
  UNION ALL SELECT NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM cur WHERE cust_id IS NULL)),
ids AS (SELECT id, count(DISTINCT cust_id) AS n FROM fresh WHERE id IS NOT NULL GROUP BY id),
served AS (SELECT DISTINCT customer_id AS id FROM served_customers WHERE customer_id IS NOT NULL),
checks AS (
  SELECT 'lost_customers' AS check_name, count(*) AS checked, count(*) FILTER (id NOT IN (SELECT id FROM ids)) AS affected FROM served
  UNION ALL SELECT 'shared_ids', count(*), count(*) FILTER (n > 1) FROM ids
  UNION ALL SELECT 'incomplete_rows', count(*), count(*) FILTER (cust_id IS NULL OR product_sold IS NULL) FROM fresh)
SELECT *, affected * 20 <= checked AS passed, bool_and(affected * 20 <= checked) OVER () AS published FROM checks
