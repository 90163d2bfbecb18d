-- uses: star
SELECT
    product_id, product_name, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS units, round(sum(value), 2)::DECIMAL(38, 2) AS revenue
FROM star
GROUP BY ALL
