-- Day number in date order (NULL first), day offset from 1990-01-01 and run key.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
days AS (SELECT DISTINCT cust_id, CAST(trans_date AS DATE) AS day FROM cur),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cust_id ORDER BY day ASC NULLS FIRST) AS INTEGER) AS day_number,
         CAST(day - DATE '1990-01-01' AS INTEGER) AS day_offset
  FROM days)
SELECT cust_id, day, day_number, day_offset, day_offset - day_number AS run_key FROM numbered
