-- uses: cleaned_sales
WITH described AS (
    SELECT
        unnest(['product', 'country', 'month', 'weekday']) AS attribute,
        unnest([product_name, customer_country, strftime(transaction_date, '%Y-%m'), dayname(transaction_date)]) AS attribute_value,
        raw.quantity IS NULL AS is_missing
    FROM cleaned_sales
),
rates AS (
    SELECT attribute, attribute_value, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count
    FROM described
    GROUP BY ALL
)
SELECT
    *,
    missing_count / row_count AS missing_rate,
    missing_rate / (SELECT nullif(count(*) - count(quantity), 0) / count(*) FROM customer_transactions) AS lift
FROM rates
