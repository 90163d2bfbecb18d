-- uses: split_lines
SELECT
    file_id,
    cells AS names,
    coalesce(list_unique(cells) = len(cells) AND list_has_all(
        ['transaction_id', 'customer_id', 'transaction_date', 'product_id', 'product_name', 'quantity', 'price', 'tax',
        'customer_first_name', 'customer_last_name', 'customer_email', 'customer_phone', 'customer_country',
        'customer_city'], cells), false) AS each_known_once,
    each_known_once AND 'transaction_id' IN cells AS valid
FROM split_lines
WHERE data_line_no = 0
