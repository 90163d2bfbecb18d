SELECT
    date_trunc('hour', delivered_at) AS delivery_hour,
    transaction_id,
    count(*) AS row_count,
    count(DISTINCT (customer_id, transaction_date, product_id, product_name, quantity, price, tax, customer_first_name,
        customer_last_name, customer_email, customer_phone, customer_country, customer_city)) AS version_count,
    first(feed_id ORDER BY delivered_at DESC, feed_id DESC) AS winning_feed_id
FROM transaction_feed
WHERE transaction_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
