-- uses: silver_transaction, transaction_fct, customer_dim, location_dim, product_dim, agg_sales_customer
SELECT *, count(*) AS row_count
FROM (
    SELECT 'transaction', 'transaction_id', transaction_id FROM silver_transaction
    UNION ALL SELECT 'transaction', 'customer_email', customer_email FROM silver_transaction
    UNION ALL SELECT 'transaction', 'customer_phone', customer_phone FROM silver_transaction
    UNION ALL SELECT 'transaction_fct', 'transaction_id', transaction_id FROM transaction_fct
    UNION ALL SELECT 'customer_dim', 'id', id FROM customer_dim
    UNION ALL SELECT 'location_dim', 'id', id FROM location_dim
    UNION ALL SELECT 'product_dim', 'id', id FROM product_dim
    UNION ALL SELECT 'customer_dim', 'email', email FROM customer_dim
    UNION ALL SELECT 'agg_sales_customer', 'customer_id', customer_id FROM agg_sales_customer
) AS checked(model_name, field_name, field_value)
WHERE field_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
