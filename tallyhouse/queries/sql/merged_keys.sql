-- uses: missing_quantity_incremental, silver_incremental, fct_incremental
-- uses: customer_dim_incremental, location_dim_incremental, product_dim_incremental
SELECT *
FROM (
    SELECT 'missing_quantity', transaction_id FROM missing_quantity_incremental
    UNION ALL SELECT 'transaction', transaction_id FROM silver_incremental
    UNION ALL SELECT 'transaction_fct', transaction_id FROM fct_incremental
    UNION ALL SELECT 'customer_dim', id FROM customer_dim_incremental
    UNION ALL SELECT 'location_dim', id FROM location_dim_incremental
    UNION ALL SELECT 'product_dim', id FROM product_dim_incremental
) AS stored(model_name, key)
