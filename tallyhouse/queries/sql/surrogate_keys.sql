-- uses: clean_strings, parse_dates
WITH parts AS (
    SELECT
        transaction_id AS source_transaction_id,
        coalesce(COLUMNS('^(customer_.*|product_name|parsed_date)$')::VARCHAR, '_dbt_utils_surrogate_key_null_')
    FROM clean_strings
    JOIN parse_dates USING (transaction_id)
)
SELECT
    source_transaction_id,
    md5(concat_ws('-', customer_first_name, customer_last_name, customer_email, customer_phone, product_name, parsed_date)) AS transaction_id,
    md5(concat_ws('-', customer_first_name, customer_last_name, customer_email, customer_phone)) AS customer_id,
    md5(product_name) AS product_id,
    md5(concat_ws('-', customer_city, customer_country)) AS customer_location_id
FROM parts
