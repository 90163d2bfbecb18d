-- uses: missing_quantity, silver_transaction, transaction_fct
-- uses: customer_dim, location_dim, product_dim
SELECT *
FROM (
    SELECT 'missing_quantity', transaction_id FROM missing_quantity
    UNION ALL SELECT 'transaction', transaction_id FROM silver_transaction
    UNION ALL SELECT 'transaction_fct', transaction_id FROM transaction_fct
    UNION ALL SELECT 'customer_dim', id FROM customer_dim
    UNION ALL SELECT 'location_dim', id FROM location_dim
    UNION ALL SELECT 'product_dim', id FROM product_dim
) AS stored(model_name, key)
