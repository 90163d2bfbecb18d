-- uses: high_water_mark, date_dim, silver = silver_transaction(merged_feed_rows), facts = transaction_fct(merged_feed_rows)
-- uses: customers = customer_dim(merged_feed_rows), locations = location_dim(merged_feed_rows)
-- uses: products = product_dim(merged_feed_rows)
WITH records(layer, model_name, record) AS (
    SELECT 'bronze', 'customer_transactions', to_json(t)
    FROM (SELECT transaction_date, product_name, quantity::VARCHAR AS quantity, price, tax FROM high_water_mark) AS t
    UNION ALL SELECT 'silver', 'transaction', to_json(t) FROM (SELECT * EXCLUDE (customer_location_id) FROM silver) AS t
    UNION ALL SELECT 'gold', 'transaction_fct', to_json(t) FROM facts AS t
    UNION ALL SELECT 'gold', 'customer_dim', to_json(t) FROM customers AS t
    UNION ALL SELECT 'gold', 'location_dim', to_json(t) FROM locations AS t
    UNION ALL SELECT 'gold', 'product_dim', to_json(t) FROM products AS t
),
declared(layer, model_name, check_kind, fields) AS (VALUES
    ('bronze', 'customer_transactions', 'not_null', ['transaction_date', 'product_name', 'quantity', 'price', 'tax']),
    ('silver', 'transaction', 'not_null', [
        'transaction_id', 'customer_id', 'product_id', 'transaction_date', 'product_name', 'customer_first_name',
        'customer_last_name', 'customer_email', 'customer_phone', 'customer_country', 'customer_city',
        'quantity', 'price', 'tax'
    ]),
    ('silver', 'transaction', 'unique', ['transaction_id', 'customer_email', 'customer_phone']),
    ('gold', 'transaction_fct', 'not_null', [
        'transaction_id', 'customer_id', 'product_id', 'customer_location_id', 'transaction_date',
        'quantity', 'price', 'tax'
    ]),
    ('gold', 'transaction_fct', 'unique', ['transaction_id']),
    ('gold', 'transaction_fct', 'relationships', ['customer_id', 'product_id', 'customer_location_id', 'transaction_date']),
    ('gold', 'customer_dim', 'not_null', ['id', 'first_name', 'last_name', 'email', 'phone']),
    ('gold', 'customer_dim', 'unique', ['id', 'email']),
    ('gold', 'location_dim', 'not_null', ['id', 'city', 'country']),
    ('gold', 'location_dim', 'unique', ['id']),
    ('gold', 'product_dim', 'not_null', ['id', 'name']),
    ('gold', 'product_dim', 'unique', ['id'])
),
members(member_of, member) AS (
    SELECT 'customer_id', id FROM customers
    UNION ALL SELECT 'customer_location_id', id FROM locations
    UNION ALL SELECT 'product_id', id FROM products
    UNION ALL SELECT 'transaction_date', date::VARCHAR FROM date_dim
),
value_counts AS (
    SELECT layer, model_name, field_name, check_kind, record ->> field_name AS value, count(record) AS row_count
    FROM (SELECT layer, model_name, check_kind, unnest(fields) AS field_name FROM declared)
    LEFT JOIN records USING (layer, model_name)
    GROUP BY ALL
)
SELECT
    layer, model_name, field_name, check_kind,
    sum(CASE
        WHEN value IS NULL THEN if(check_kind = 'not_null', row_count, 0)
        WHEN check_kind = 'unique' AND row_count > 1 THEN 1
        WHEN check_kind = 'relationships' AND member IS NULL THEN row_count
        ELSE 0
    END)::BIGINT AS failures,
    if(check_kind = 'not_null', 20, 0)::BIGINT AS error_over,
    CASE WHEN failures > error_over THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM value_counts
LEFT JOIN members ON member_of = field_name AND member = value
GROUP BY layer, model_name, field_name, check_kind
