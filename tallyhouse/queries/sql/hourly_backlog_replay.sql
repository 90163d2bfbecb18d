-- uses: transaction_fct, deliveries = cleaned_sales(feed_by_number)
WITH per_run AS (
    SELECT *, date_trunc('hour', raw.delivered_at) AS last_run_hour
    FROM deliveries
    WHERE raw.delivered_at > (SELECT coalesce(max(load_timestamp), '-infinity') FROM customer_transactions)
    QUALIFY row_number() OVER (PARTITION BY last_run_hour, raw.source_id ORDER BY raw.delivered_at DESC, raw.feed_id DESC) = 1
)
SELECT transaction_id, customer_id, product_id, customer_location_id, transaction_date, quantity, price, tax, last_run_hour
FROM per_run
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY raw.delivered_at DESC, raw.source_id DESC) = 1
UNION ALL
SELECT *, NULL FROM transaction_fct ANTI JOIN per_run USING (transaction_id)
