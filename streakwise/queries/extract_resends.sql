-- Extract rows delivered more than once.
SELECT trans_id, extracted_at, count(*) AS copies FROM tx_extract GROUP BY ALL HAVING count(*) > 1
