SELECT
    nullif(transaction_id, '') AS transaction_id,
    customer_id,
    nullif(transaction_date, '') AS transaction_date,
    nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name,
    quantity,
    nullif(price, '') AS price,
    nullif(tax, '') AS tax,
    nullif(customer_first_name, '') AS customer_first_name,
    nullif(customer_last_name, '') AS customer_last_name,
    nullif(customer_email, '') AS customer_email,
    nullif(customer_phone, '') AS customer_phone,
    nullif(customer_country, '') AS customer_country,
    nullif(customer_city, '') AS customer_city,
    load_timestamp
FROM customer_transactions
