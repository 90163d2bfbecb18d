-- uses: cleaned_sales
SELECT customer_id AS id, customer_first_name AS first_name, customer_last_name AS last_name,
    customer_email AS email, customer_phone AS phone
FROM cleaned_sales
QUALIFY row_number() OVER (PARTITION BY id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST) = 1
