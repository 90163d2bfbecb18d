-- uses: facts = elt_run_resume, date_dim, location_dim, new_locations = location_dim(merged_export_rows)
WITH locations AS (
    SELECT * FROM new_locations
    UNION ALL
    SELECT * FROM location_dim ANTI JOIN new_locations USING (id)
),
grouped AS (
    SELECT 'agg_sales_monthly' AS mart, strftime(date, '%Y-%m') AS group_key, quantity, price
    FROM facts JOIN date_dim ON date = transaction_date
    UNION ALL
    SELECT 'agg_sales_customer', customer_id, quantity, price FROM facts
    UNION ALL
    SELECT 'agg_sales_country', country, quantity, price FROM facts JOIN locations ON id = customer_location_id
)
SELECT mart, group_key, round(sum(quantity * price::DECIMAL(38, 4)), 2)::DECIMAL(38, 2) AS revenue FROM grouped GROUP BY ALL
