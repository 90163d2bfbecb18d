WITH cells AS (
    UNPIVOT (SELECT DISTINCT * EXCLUDE (delivered_at, customer_id, quantity), transaction_id AS own_id FROM transaction_feed)
    ON COLUMNS(* EXCLUDE (feed_id, own_id)) INTO NAME field_name VALUE cell
)
SELECT
    feed_id,
    field_name,
    own_id AS transaction_id,
    length(cell)::INT AS text_length,
    if(field_name LIKE 'customer%' OR field_name = 'product_name', 100, 20) AS max_length
FROM cells
WHERE text_length > max_length
