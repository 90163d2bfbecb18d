-- uses: split_lines, csv_headers
WITH mapped AS (
    SELECT
        file_id, line_no, line_text, names, valid, len(cells) AS width,
        nullif(cells[list_position(names, 'transaction_id')], '') AS transaction_id,
        nullif(cells[list_position(names, 'customer_id')], '') AS customer_id,
        nullif(cells[list_position(names, 'transaction_date')], '') AS transaction_date,
        nullif(cells[list_position(names, 'product_id')], '') AS product_id,
        nullif(cells[list_position(names, 'product_name')], '') AS product_name,
        nullif(cells[list_position(names, 'quantity')], '') AS quantity,
        nullif(cells[list_position(names, 'price')], '') AS price,
        nullif(cells[list_position(names, 'tax')], '') AS tax,
        nullif(cells[list_position(names, 'customer_first_name')], '') AS customer_first_name,
        nullif(cells[list_position(names, 'customer_last_name')], '') AS customer_last_name,
        nullif(cells[list_position(names, 'customer_email')], '') AS customer_email,
        nullif(cells[list_position(names, 'customer_phone')], '') AS customer_phone,
        nullif(cells[list_position(names, 'customer_country')], '') AS customer_country,
        nullif(cells[list_position(names, 'customer_city')], '') AS customer_city
    FROM split_lines
    JOIN csv_headers USING (file_id)
    WHERE data_line_no > 0
)
SELECT
    * EXCLUDE (valid, width) REPLACE (try_cast(customer_id AS DOUBLE) AS customer_id, try_cast(quantity AS DOUBLE) AS quantity),
    CASE
        WHEN NOT valid THEN 'bad_header'
        WHEN width IS DISTINCT FROM len(names) THEN 'malformed'
        WHEN false IN list_transform([m.customer_id, m.quantity], lambda cell:
            regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(cell AS DOUBLE))
        ) THEN 'bad_number'
        WHEN transaction_id IS NULL THEN 'null_key'
        WHEN greatest(0, length(transaction_id), length(transaction_date), length(product_id), length(price), length(tax)) > 20
            OR greatest(0, length(product_name), length(customer_first_name), length(customer_last_name), length(customer_email),
                length(customer_phone), length(customer_country), length(customer_city)) > 100 THEN 'too_long'
    END AS reason
FROM mapped AS m
