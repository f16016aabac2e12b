-- All current sales of two customers.
SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1 AND cust_id IN (7, 9900001)
