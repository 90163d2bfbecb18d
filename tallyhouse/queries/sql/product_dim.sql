-- uses: cleaned_sales
SELECT product_id AS id, product_name AS name
FROM cleaned_sales
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST) = 1
