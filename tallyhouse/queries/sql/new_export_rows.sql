-- uses: csv_landing_load
SELECT * FROM csv_landing_load
WHERE load_timestamp > (SELECT coalesce(max(load_timestamp), '-infinity') FROM customer_transactions)
