-- uses: missing_quantity, still_missing = missing_quantity(landing_upsert)
SELECT * FROM still_missing
UNION ALL
SELECT * FROM missing_quantity ANTI JOIN still_missing USING (transaction_id)
