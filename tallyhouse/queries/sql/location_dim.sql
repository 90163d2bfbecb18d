-- uses: cleaned_sales
SELECT customer_location_id AS id, customer_city AS city, customer_country AS country
FROM cleaned_sales
QUALIFY row_number() OVER (PARTITION BY id ORDER BY city NULLS FIRST, country NULLS FIRST) = 1
