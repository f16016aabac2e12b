-- Streak ending on the latest sale day, for customers who bought that day.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
last AS (SELECT max(CAST(trans_date AS DATE)) AS d FROM cur),
days AS (SELECT DISTINCT cust_id, CAST(trans_date AS DATE) AS d FROM cur WHERE cust_id IS NOT NULL AND trans_date IS NOT NULL),
gaps AS (
  SELECT cust_id, max(d) AS last_gap_day FROM (
    SELECT cust_id, d, d - lag(d) OVER (PARTITION BY cust_id ORDER BY d) AS step FROM days)
  WHERE step IS NULL OR step > 1 GROUP BY cust_id)
SELECT days.cust_id, CAST(last.d - gaps.last_gap_day + 1 AS BIGINT) AS current_streak
FROM days JOIN last ON days.d = last.d JOIN gaps USING (cust_id)
