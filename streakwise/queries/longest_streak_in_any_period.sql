-- Each customer's longest run of consecutive purchase days among the days of each period.
WITH periods (period_start, period_end) AS (
  VALUES (DATE '2024-02-01', DATE '2024-02-29'), (DATE '2024-11-15', DATE '2025-02-14'), (DATE '2024-01-01', DATE '2025-12-31')),
cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1),
days AS (
  SELECT DISTINCT period_start, period_end, cust_id, CAST(trans_date AS DATE) AS d
  FROM cur JOIN periods ON CAST(trans_date AS DATE) BETWEEN period_start AND period_end),
runs AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY period_start, period_end, cust_id ORDER BY d) AS INTEGER) AS run FROM days),
sizes AS (SELECT period_start, period_end, cust_id, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT period_start, period_end, cust_id, max(n) AS longest_streak FROM sizes GROUP BY ALL
