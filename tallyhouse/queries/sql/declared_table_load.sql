-- uses: split_lines, csv_headers
WITH lines AS (
    SELECT received_at, file_id, line_no, map(names, cells) AS cell
    FROM split_lines JOIN csv_headers USING (file_id) JOIN csv_files USING (file_id)
    WHERE data_line_no > 0 AND each_known_once AND len(cells) = len(names)
),
customers AS (
    SELECT *, try_cast(cell['customer_id'] AS DOUBLE) + 0 AS number FROM lines
    WHERE regexp_full_match(cell['customer_id'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(number)
        AND greatest(0, length(cell['customer_first_name']), length(cell['customer_last_name']), length(cell['customer_email']),
            length(cell['customer_phone']), length(cell['customer_country']), length(cell['customer_city'])) <= 100
),
products AS (
    SELECT * FROM lines
    WHERE cell['product_id'] <> '' AND greatest(length(cell['product_id']), length(cell['price'])) <= 20
        AND greatest(0, length(cell['product_name'])) <= 100
)
-- A column that a file lacks is null in its map, which arg_max passes over. An empty cell is not.
SELECT
    'customers' AS table_name,
    number AS customer_id,
    nullif(arg_max(cell['customer_first_name'], (received_at, file_id, line_no)), '') AS customer_first_name,
    nullif(arg_max(cell['customer_last_name'], (received_at, file_id, line_no)), '') AS customer_last_name,
    nullif(arg_max(cell['customer_email'], (received_at, file_id, line_no)), '') AS customer_email,
    nullif(arg_max(cell['customer_phone'], (received_at, file_id, line_no)), '') AS customer_phone,
    nullif(arg_max(cell['customer_country'], (received_at, file_id, line_no)), '') AS customer_country,
    nullif(arg_max(cell['customer_city'], (received_at, file_id, line_no)), '') AS customer_city,
    NULL::VARCHAR AS product_id, NULL::VARCHAR AS product_name, NULL::VARCHAR AS price,
    max(received_at) AS load_timestamp
FROM customers GROUP BY number
UNION ALL BY NAME
SELECT
    'products' AS table_name,
    cell['product_id'] AS product_id,
    nullif(arg_max(cell['product_name'], (received_at, file_id, line_no)), '') AS product_name,
    nullif(arg_max(cell['price'], (received_at, file_id, line_no)), '') AS price,
    max(received_at) AS load_timestamp
FROM products GROUP BY cell['product_id']
