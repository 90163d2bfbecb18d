-- uses: winning_feed
SELECT
    transaction_id,
    feed_id,
    delivered_at,
    transaction_id NOT IN (SELECT transaction_id FROM customer_transactions) AS is_new,
    (epoch_us(mark) - epoch_us(delivered_at)) // 1000000 AS seconds_behind
FROM winning_feed, (SELECT max(load_timestamp) AS mark FROM customer_transactions)
WHERE delivered_at <= mark
