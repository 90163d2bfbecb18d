-- uses: clean_strings, parse_dates, parse_numbers, surrogate_keys
SELECT
    k.transaction_id, k.customer_id, k.product_id, d.parsed_date AS transaction_date, c.product_name,
    c.customer_first_name, c.customer_last_name, c.customer_email, c.customer_phone,
    k.customer_location_id, c.customer_country, c.customer_city, n.quantity, n.price, n.tax,
    t AS raw
FROM customer_transactions AS t
JOIN clean_strings AS c ON c.transaction_id = t.transaction_id
JOIN parse_dates AS d ON d.transaction_id = t.transaction_id
JOIN parse_numbers AS n ON n.transaction_id = t.transaction_id
JOIN surrogate_keys AS k ON k.source_transaction_id = t.transaction_id
