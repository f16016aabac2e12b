-- Runs of at least five days with a sale extracted within two days, once the extracts reach the fourth day after them.
WITH days AS (
  SELECT DISTINCT cust_id, CAST(trans_date AS DATE) AS d
  FROM tx_extract
  WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL AND extracted_at < CAST(trans_date AS DATE) + INTERVAL 3 DAY),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY cust_id ORDER BY d) AS INTEGER) AS run FROM days),
streaks AS (SELECT cust_id, min(d) AS streak_start, max(d) AS streak_end, count(*) AS days FROM runs GROUP BY cust_id, run)
SELECT *, streak_end + 4 AS alert_day
FROM streaks
WHERE days >= 5 AND streak_end + 4 <= (SELECT max(extracted_at) FROM tx_extract)
