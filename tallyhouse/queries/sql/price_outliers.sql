-- uses: cleaned_sales
WITH usual AS (
    SELECT product_name, list_sort(list(abs(price)))[(count(*) + 1) // 2] AS usual_price
    FROM cleaned_sales
    WHERE price <> 0
    GROUP BY product_name
)
SELECT
    raw.transaction_id, s.product_name, price, usual_price,
    round(quantity * price::DECIMAL(38, 4), 2)::DECIMAL(38, 2) AS revenue
FROM cleaned_sales AS s
JOIN usual ON usual.product_name IS NOT DISTINCT FROM s.product_name
WHERE price <> 0 AND greatest(abs(price), usual_price) > 5 * least(abs(price), usual_price)::DECIMAL(38, 4)
