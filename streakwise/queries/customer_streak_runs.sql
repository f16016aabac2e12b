-- Every run of consecutive purchase days per customer; a NULL day is a run of its own.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
days AS (SELECT DISTINCT cust_id, CAST(trans_date AS DATE) AS d FROM cur),
marks AS (
  SELECT *, CASE WHEN d IS NOT NULL AND d - lag(d) OVER (PARTITION BY cust_id, d IS NULL ORDER BY d) = 1
                 THEN 0 ELSE 1 END AS opens
  FROM days),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY cust_id, d IS NULL ORDER BY d ROWS UNBOUNDED PRECEDING) AS run FROM marks),
sizes AS (SELECT cust_id, d IS NULL AS nul, run, min(d) AS run_start, max(d) AS run_end, count(*) AS n FROM runs GROUP BY ALL)
SELECT cust_id, run_start, run_end, n AS days FROM sizes
