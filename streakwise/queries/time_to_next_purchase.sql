-- Kaplan-Meier estimate of the share of purchases of a product not yet repeated after so many days.
WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1),
days AS (
  SELECT DISTINCT cust_id, product_sold, CAST(trans_date AS DATE) AS d FROM cur
  WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL AND product_sold IS NOT NULL),
waits AS (
  SELECT product_sold, lead(d) OVER (PARTITION BY cust_id, product_sold ORDER BY d) AS next_day,
         coalesce(next_day, (SELECT max(d) FROM days)) - d AS n
  FROM days),
ended AS (SELECT product_sold, n, count(*) AS returned FROM waits WHERE next_day IS NOT NULL GROUP BY ALL),
risk AS (
  SELECT e.product_sold, e.n, e.returned, count(*) AS at_risk
  FROM ended e JOIN waits w ON w.product_sold = e.product_sold AND w.n >= e.n GROUP BY ALL)
SELECT product_sold, CAST(n AS INTEGER) AS days, at_risk, returned,
       round(product(1 - returned / at_risk) OVER (PARTITION BY product_sold ORDER BY n), 9) AS not_returned
FROM risk
