-- uses: missing_quantity, silver_transaction, transaction_fct, customer_dim, location_dim, product_dim, date_dim
-- uses: agg_sales_monthly, agg_sales_customer, agg_sales_country
SELECT *
FROM (
    SELECT 'bronze', 'customer_transactions', 'view', count(*) FROM customer_transactions
    UNION ALL SELECT 'bronze', 'missing_quantity', 'incremental', count(*) FROM missing_quantity
    UNION ALL SELECT 'silver', 'transaction', 'incremental', count(*) FROM silver_transaction
    UNION ALL SELECT 'gold', 'transaction_fct', 'incremental', count(*) FROM transaction_fct
    UNION ALL SELECT 'gold', 'customer_dim', 'incremental', count(*) FROM customer_dim
    UNION ALL SELECT 'gold', 'location_dim', 'incremental', count(*) FROM location_dim
    UNION ALL SELECT 'gold', 'product_dim', 'incremental', count(*) FROM product_dim
    UNION ALL SELECT 'gold', 'date_dim', 'table', count(*) FROM date_dim
    UNION ALL SELECT 'data_marts', 'agg_sales_monthly', 'view', count(*) FROM agg_sales_monthly
    UNION ALL SELECT 'data_marts', 'agg_sales_customer', 'view', count(*) FROM agg_sales_customer
    UNION ALL SELECT 'data_marts', 'agg_sales_country', 'view', count(*) FROM agg_sales_country
) AS models(schema_name, model_name, materialization, row_count)
