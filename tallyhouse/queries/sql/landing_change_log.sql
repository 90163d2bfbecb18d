-- uses: winning_feed
WITH compared AS (
    SELECT
        transaction_id,
        nullif(concat_ws(',',
            if(w.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
            if(w.transaction_date IS DISTINCT FROM t.transaction_date, 'transaction_date', NULL),
            if(w.product_id IS DISTINCT FROM t.product_id, 'product_id', NULL),
            if(w.product_name IS DISTINCT FROM t.product_name, 'product_name', NULL),
            if(w.quantity IS DISTINCT FROM t.quantity, 'quantity', NULL),
            if(w.price IS DISTINCT FROM t.price, 'price', NULL),
            if(w.tax IS DISTINCT FROM t.tax, 'tax', NULL),
            if(w.customer_first_name IS DISTINCT FROM t.customer_first_name, 'customer_first_name', NULL),
            if(w.customer_last_name IS DISTINCT FROM t.customer_last_name, 'customer_last_name', NULL),
            if(w.customer_email IS DISTINCT FROM t.customer_email, 'customer_email', NULL),
            if(w.customer_phone IS DISTINCT FROM t.customer_phone, 'customer_phone', NULL),
            if(w.customer_country IS DISTINCT FROM t.customer_country, 'customer_country', NULL),
            if(w.customer_city IS DISTINCT FROM t.customer_city, 'customer_city', NULL)
        ), '') AS differing,
        t.load_timestamp AS previous_load_timestamp,
        w.delivered_at AS load_timestamp
    FROM winning_feed AS w
    LEFT JOIN customer_transactions AS t USING (transaction_id)
)
SELECT
    transaction_id,
    CASE WHEN previous_load_timestamp IS NULL THEN 'inserted' WHEN differing IS NULL THEN 'unchanged' ELSE 'changed' END AS change_kind,
    if(change_kind = 'changed', differing, NULL) AS changed_columns,
    previous_load_timestamp,
    load_timestamp
FROM compared
