-- Current sale day against the day of the first extract.
WITH cur AS (
  SELECT * FROM tx_extract
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1
),
firsts AS (SELECT trans_id, CAST(min(extracted_at) AS DATE) AS first_extract_day FROM tx_extract GROUP BY trans_id)
SELECT trans_id, CAST(cur.trans_date AS DATE) AS sale_day, first_extract_day,
       CAST(first_extract_day - CAST(cur.trans_date AS DATE) AS INTEGER) AS lag_days
FROM cur JOIN firsts USING (trans_id)
WHERE cur.trans_date IS NOT NULL AND first_extract_day - CAST(cur.trans_date AS DATE) > 1
