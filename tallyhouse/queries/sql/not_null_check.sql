-- uses: silver_transaction, transaction_fct, customer_dim, location_dim, product_dim
-- uses: agg_sales_monthly, agg_sales_customer, agg_sales_country
WITH counts AS (
    SELECT 'customer_transactions' AS model_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT transaction_date, product_name, quantity, price, tax FROM customer_transactions)
    UNION ALL BY NAME
    SELECT 'transaction' AS model_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * EXCLUDE (customer_location_id) FROM silver_transaction)
    UNION ALL BY NAME
    SELECT 'transaction_fct' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM transaction_fct
    UNION ALL BY NAME
    SELECT 'customer_dim' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM customer_dim
    UNION ALL BY NAME
    SELECT 'location_dim' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM location_dim
    UNION ALL BY NAME
    SELECT 'product_dim' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM product_dim
    UNION ALL BY NAME
    SELECT 'agg_sales_monthly' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM agg_sales_monthly
    UNION ALL BY NAME
    SELECT 'agg_sales_customer' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM agg_sales_customer
    UNION ALL BY NAME
    SELECT 'agg_sales_country' AS model_name, count(*) AS row_count, count(COLUMNS(*)) FROM agg_sales_country
)
SELECT
    model_name, field_name, row_count, row_count - filled AS failures,
    CASE WHEN failures > 20 THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model_name, row_count)) INTO NAME field_name VALUE filled)
