SELECT
    feed_id,
    delivered_at,
    if(f.transaction_id IN tokens, NULL, f.transaction_id) AS transaction_id,
    customer_id,
    if(f.transaction_date IN tokens, NULL, f.transaction_date) AS transaction_date,
    if(f.product_id IN tokens, NULL, f.product_id) AS product_id,
    if(f.product_name IN tokens, NULL, f.product_name) AS product_name,
    quantity,
    if(f.price IN tokens, NULL, f.price) AS price,
    if(f.tax IN tokens, NULL, f.tax) AS tax,
    if(f.customer_first_name IN tokens, NULL, f.customer_first_name) AS customer_first_name,
    if(f.customer_last_name IN tokens, NULL, f.customer_last_name) AS customer_last_name,
    if(f.customer_email IN tokens, NULL, f.customer_email) AS customer_email,
    if(f.customer_phone IN tokens, NULL, f.customer_phone) AS customer_phone,
    if(f.customer_country IN tokens, NULL, f.customer_country) AS customer_country,
    if(f.customer_city IN tokens, NULL, f.customer_city) AS customer_city,
    len(list_filter([f.transaction_id, f.transaction_date, f.product_id, f.product_name, f.price, f.tax,
        f.customer_first_name, f.customer_last_name, f.customer_email, f.customer_phone, f.customer_country,
        f.customer_city], lambda cell: cell IN tokens))::INT AS nulled_cells
FROM transaction_feed AS f,
    (SELECT ['', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None'] AS tokens)
