-- Merged facts always have their customer, product and location, so only a day off the calendar can hold a run.
-- uses: merged_marts, fct_incremental, date_dim, agg_sales_monthly, agg_sales_customer, agg_sales_country
WITH orphans AS (
    SELECT * FROM fct_incremental ANTI JOIN date_dim ON date = transaction_date WHERE transaction_date IS NOT NULL
),
earlier_marts AS (
    SELECT 'agg_sales_monthly', printf('%04d-%02d', year, month), monthly_revenue FROM agg_sales_monthly
    UNION ALL SELECT 'agg_sales_customer', * FROM agg_sales_customer
    UNION ALL SELECT 'agg_sales_country', * FROM agg_sales_country
)
SELECT 2 AS run_no, 'published' AS outcome, * FROM merged_marts
UNION ALL SELECT 1, 'published', * FROM merged_marts WHERE NOT EXISTS (FROM orphans)
UNION ALL SELECT 1, 'held', * FROM earlier_marts WHERE EXISTS (FROM orphans)
