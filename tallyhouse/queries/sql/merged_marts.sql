-- uses: fct_incremental, date_dim, location_dim_incremental
WITH grouped AS (
    SELECT 'agg_sales_monthly' AS mart, strftime(date, '%Y-%m') AS group_key, quantity, price
    FROM fct_incremental JOIN date_dim ON date = transaction_date
    UNION ALL
    SELECT 'agg_sales_customer', customer_id, quantity, price FROM fct_incremental
    UNION ALL
    SELECT 'agg_sales_country', country, quantity, price
    FROM fct_incremental JOIN location_dim_incremental ON id = customer_location_id
)
SELECT mart, group_key, round(sum(quantity * price::DECIMAL(38, 4)), 2)::DECIMAL(38, 2) AS revenue FROM grouped GROUP BY ALL
