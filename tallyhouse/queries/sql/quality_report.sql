-- uses: warehouse_full_build, not_null_check, unique_check, relationships_check
WITH results AS (
    SELECT model_name, field_name, 'not_null' AS check_kind, failures, 20::BIGINT AS error_over FROM not_null_check
    UNION ALL
    SELECT model_name, field_name, 'unique', count(field_value), 0
    FROM (VALUES
        ('transaction', 'transaction_id'),
        ('transaction', 'customer_email'),
        ('transaction', 'customer_phone'),
        ('transaction_fct', 'transaction_id'),
        ('customer_dim', 'id'),
        ('location_dim', 'id'),
        ('product_dim', 'id'),
        ('customer_dim', 'email'),
        ('agg_sales_customer', 'customer_id')
    ) AS declared(model_name, field_name)
    LEFT JOIN unique_check USING (model_name, field_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'transaction_fct', field_name, 'relationships', coalesce(sum(fact_rows) FILTER (build_state = 'complete'), 0)::BIGINT, 0
    FROM unnest(['customer_id', 'product_id', 'customer_location_id', 'transaction_date']) AS declared(field_name)
    LEFT JOIN relationships_check USING (field_name)
    GROUP BY ALL
)
SELECT
    schema_name AS layer,
    results.*,
    CASE WHEN failures > error_over THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM results
JOIN warehouse_full_build USING (model_name)
