-- uses: loadable_feed
SELECT * FROM loadable_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, feed_id DESC) = 1
