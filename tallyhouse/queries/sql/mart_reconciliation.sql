-- uses: star, agg_sales_monthly, agg_sales_customer, agg_sales_country
SELECT
    mart,
    coalesce(sum(value), 0) AS fact_revenue,
    count(transaction_id) - count(value) AS unvalued_rows,
    count(transaction_id) FILTER (mart = 'agg_sales_monthly' AND date IS NULL) AS dropped_rows,
    coalesce(sum(value) FILTER (mart = 'agg_sales_monthly' AND date IS NULL), 0) AS dropped_revenue,
    coalesce(published, 0) AS mart_revenue,
    mart_revenue::DECIMAL(38, 4) + dropped_revenue - fact_revenue AS rounding_gap
FROM (
    SELECT 'agg_sales_monthly', sum(monthly_revenue) FROM agg_sales_monthly
    UNION ALL SELECT 'agg_sales_customer', sum(revenue) FROM agg_sales_customer
    UNION ALL SELECT 'agg_sales_country', sum(monthly_revenue) FROM agg_sales_country
) AS marts(mart, published)
LEFT JOIN star ON true
GROUP BY mart, published
