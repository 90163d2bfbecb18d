-- uses: transaction_fct, date_dim, location_dim, product_dim
SELECT
    f.*, d.date, d.year_number AS year, d.month_of_year AS month, d.quarter_of_year AS quarter,
    l.country, p.name AS product_name, quantity * price::DECIMAL(38, 4) AS value
FROM transaction_fct AS f
JOIN location_dim AS l ON l.id = f.customer_location_id
JOIN product_dim AS p ON p.id = f.product_id
LEFT JOIN date_dim AS d ON d.date = f.transaction_date
