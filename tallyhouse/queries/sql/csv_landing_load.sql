-- uses: judged_lines
WITH writes AS (
    SELECT j.*, received_at AS load_timestamp, row_number() OVER (ORDER BY received_at, file_id, line_no) AS turn
    FROM judged_lines AS j
    JOIN csv_files USING (file_id)
    WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT *, 0 AS turn FROM customer_transactions
)
SELECT
    transaction_id,
    arg_max_null(customer_id, turn) FILTER (turn = 0 OR 'customer_id' IN names) AS customer_id,
    arg_max_null(transaction_date, turn) FILTER (turn = 0 OR 'transaction_date' IN names) AS transaction_date,
    arg_max_null(product_id, turn) FILTER (turn = 0 OR 'product_id' IN names) AS product_id,
    arg_max_null(product_name, turn) FILTER (turn = 0 OR 'product_name' IN names) AS product_name,
    arg_max_null(quantity, turn) FILTER (turn = 0 OR 'quantity' IN names) AS quantity,
    arg_max_null(price, turn) FILTER (turn = 0 OR 'price' IN names) AS price,
    arg_max_null(tax, turn) FILTER (turn = 0 OR 'tax' IN names) AS tax,
    arg_max_null(customer_first_name, turn) FILTER (turn = 0 OR 'customer_first_name' IN names) AS customer_first_name,
    arg_max_null(customer_last_name, turn) FILTER (turn = 0 OR 'customer_last_name' IN names) AS customer_last_name,
    arg_max_null(customer_email, turn) FILTER (turn = 0 OR 'customer_email' IN names) AS customer_email,
    arg_max_null(customer_phone, turn) FILTER (turn = 0 OR 'customer_phone' IN names) AS customer_phone,
    arg_max_null(customer_country, turn) FILTER (turn = 0 OR 'customer_country' IN names) AS customer_country,
    arg_max_null(customer_city, turn) FILTER (turn = 0 OR 'customer_city' IN names) AS customer_city,
    arg_max(load_timestamp, turn) AS load_timestamp
FROM writes
GROUP BY transaction_id
