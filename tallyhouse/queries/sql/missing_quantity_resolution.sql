-- uses: missing_quantity_incremental, landing_upsert
SELECT
    transaction_id,
    if(l.quantity IS NULL, 'open', 'resolved') AS status,
    q.load_timestamp AS quarantined_at,
    if(l.quantity IS NULL, NULL, l.load_timestamp) AS resolved_at,
    l.quantity AS resolved_quantity
FROM missing_quantity_incremental AS q
JOIN landing_upsert AS l USING (transaction_id)
