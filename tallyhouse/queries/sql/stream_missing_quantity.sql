-- uses: loadable_feed, winning_feed
SELECT
    transaction_id, count(*) AS missing_versions, min(f.delivered_at) AS first_missing_at,
    w.delivered_at AS latest_at, w.quantity AS latest_quantity, w.quantity IS NULL AS is_open
FROM loadable_feed AS f
JOIN winning_feed AS w USING (transaction_id)
WHERE f.quantity IS NULL
GROUP BY ALL
