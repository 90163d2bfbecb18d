-- uses: mart = agg_sales_monthly(first_landing)
SELECT * FROM mart
