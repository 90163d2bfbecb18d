-- uses: built_keys, deliveries = cleaned_sales(feed_by_number)
WITH sightings AS (
    SELECT
        unnest(['customer_dim', 'product_dim', 'location_dim']) AS model_name,
        unnest([customer_id, product_id, customer_location_id]) AS key,
        raw.delivered_at
    FROM deliveries
)
SELECT model_name, key AS id, min(delivered_at) AS first_seen, max(delivered_at) AS last_seen, count(*) AS feed_rows
FROM sightings ANTI JOIN built_keys USING (model_name, key)
GROUP BY ALL
