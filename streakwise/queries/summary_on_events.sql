-- Most frequent event types and longest daily streaks from events.
WITH tx AS (
  SELECT CAST(user_id AS VARCHAR) AS customer_id, CAST(ts AS DATE) AS transaction_date,
         event_type AS product, 1 AS units
  FROM events),
totals AS (SELECT customer_id, product, sum(units) AS total FROM tx GROUP BY 1, 2),
best AS (
  SELECT customer_id, product FROM totals
  QUALIFY total IS NOT DISTINCT FROM max(total) OVER (PARTITION BY customer_id)),
active AS (SELECT DISTINCT customer_id, transaction_date AS d FROM tx),
marks AS (
  SELECT *, CASE WHEN d IS NOT NULL AND d - lag(d) OVER (PARTITION BY customer_id, d IS NULL ORDER BY d) = 1 THEN 0 ELSE 1 END AS opens
  FROM active),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id, d IS NULL ORDER BY d ROWS UNBOUNDED PRECEDING) AS run FROM marks),
sizes AS (SELECT customer_id, d IS NULL AS nul, run, count(*) AS n FROM runs GROUP BY ALL),
longest AS (SELECT customer_id, max(n) AS n FROM sizes GROUP BY 1)
SELECT lpad(coalesce(best.customer_id, longest.customer_id), 7, '0') AS customer_id,
       product AS favourite_product, n AS longest_streak
FROM best FULL JOIN longest ON best.customer_id = longest.customer_id
