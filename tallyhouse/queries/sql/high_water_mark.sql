-- uses: landing_upsert
SELECT * FROM landing_upsert
WHERE load_timestamp > (SELECT coalesce(max(load_timestamp), '-infinity') FROM customer_transactions)
