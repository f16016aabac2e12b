-- Each current sale with its customer's favourite product and longest streak over the sales at earlier times.
WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1),
earlier AS (
  SELECT s.trans_id, e.product_sold, e.units_sold, CAST(e.trans_date AS DATE) AS d
  FROM cur s JOIN cur e ON e.cust_id = s.cust_id AND e.trans_date < s.trans_date),
totals AS (SELECT trans_id, product_sold, sum(units_sold) AS total FROM earlier GROUP BY ALL),
favourites AS (
  SELECT trans_id, product_sold AS favourite_before FROM totals
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY total DESC NULLS LAST, product_sold NULLS LAST) = 1),
days AS (SELECT DISTINCT trans_id, d FROM earlier),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY trans_id ORDER BY d) AS INTEGER) AS run FROM days),
sizes AS (SELECT trans_id, run, count(*) AS n FROM runs GROUP BY ALL),
streaks AS (SELECT trans_id, max(n) AS streak_before FROM sizes GROUP BY trans_id)
SELECT trans_id, cust_id, trans_date, product_sold, units_sold, favourite_before, streak_before
FROM cur LEFT JOIN favourites USING (trans_id) LEFT JOIN streaks USING (trans_id)
