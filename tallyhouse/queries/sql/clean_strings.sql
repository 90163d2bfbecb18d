SELECT
    transaction_id,
    nullif(trim(transaction_date, ' '), '') AS transaction_date,
    nullif(trim(product_name, ' '), '') AS product_name,
    nullif(trim(price, ' '), '') AS price,
    nullif(trim(tax, ' '), '') AS tax,
    nullif(trim(customer_first_name, ' '), '') AS customer_first_name,
    nullif(trim(customer_last_name, ' '), '') AS customer_last_name,
    nullif(trim(customer_email, ' '), '') AS customer_email,
    nullif(trim(customer_phone, ' '), '') AS customer_phone,
    nullif(trim(customer_country, ' '), '') AS customer_country,
    nullif(trim(customer_city, ' '), '') AS customer_city
FROM customer_transactions
