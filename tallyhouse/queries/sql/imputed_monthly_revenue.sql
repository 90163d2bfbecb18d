-- uses: cleaned_sales, impute_quantity_median, date_dim
SELECT
    year_number AS year,
    month_of_year AS month,
    round(coalesce(sum(quantity * price::DECIMAL(38, 4)), 0), 2)::DECIMAL(38, 2) AS reported_revenue,
    count(imputed_quantity * price::DECIMAL(38, 4)) AS imputed_rows,
    round(coalesce(sum(imputed_quantity * price::DECIMAL(38, 4)), 0), 2)::DECIMAL(38, 2) AS imputed_revenue,
    reported_revenue + imputed_revenue AS estimated_revenue
FROM cleaned_sales AS s
JOIN date_dim ON date = transaction_date
LEFT JOIN impute_quantity_median AS i ON i.transaction_id = s.raw.transaction_id
GROUP BY year_number, month_of_year
