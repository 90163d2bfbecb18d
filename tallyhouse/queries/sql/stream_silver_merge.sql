-- uses: deliveries = cleaned_sales(feed_by_number)
SELECT * EXCLUDE (raw), raw.feed_id, raw.delivered_at
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY raw.delivered_at DESC, raw.feed_id DESC) = 1
