-- uses: cleaned_sales
WITH medians AS (
    SELECT product_id, list_sort(list(quantity))[(count(*) + 1) // 2] AS median
    FROM cleaned_sales
    WHERE quantity IS NOT NULL
    GROUP BY ROLLUP (product_id)
)
SELECT
    raw.transaction_id,
    s.product_id,
    coalesce(own.median, overall.median) AS imputed_quantity,
    CASE WHEN own.median IS NOT NULL THEN 'product' WHEN overall.median IS NOT NULL THEN 'overall' END AS basis
FROM cleaned_sales AS s
LEFT JOIN medians AS own ON own.product_id = s.product_id
LEFT JOIN medians AS overall ON overall.product_id IS NULL
WHERE raw.quantity IS NULL
