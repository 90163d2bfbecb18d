-- uses: transaction_fct, fct_incremental, customer_dim, location_dim, product_dim, date_dim
WITH facts AS (
    SELECT 'complete' AS build_state, * FROM transaction_fct
    UNION ALL
    SELECT 'facts_ahead', * EXCLUDE (merge_action) FROM fct_incremental
)
SELECT *, count(*) AS fact_rows
FROM (
    SELECT build_state, 'customer_id', customer_id FROM facts ANTI JOIN customer_dim ON id = customer_id
    UNION ALL
    SELECT build_state, 'product_id', product_id FROM facts ANTI JOIN product_dim ON id = product_id
    UNION ALL
    SELECT build_state, 'customer_location_id', customer_location_id FROM facts ANTI JOIN location_dim ON id = customer_location_id
    UNION ALL
    SELECT build_state, 'transaction_date', transaction_date::VARCHAR FROM facts ANTI JOIN date_dim ON date = transaction_date
) AS orphans(build_state, field_name, field_value)
WHERE field_value IS NOT NULL
GROUP BY ALL
