-- uses: star
SELECT
    (4 - bit_count(grouping(year, quarter, country, product_name)))::INT AS depth, year, quarter, country, product_name,
    count(*) AS fact_rows, count(DISTINCT customer_id) AS customers, round(sum(value), 2)::DECIMAL(38, 2) AS revenue
FROM star
WHERE date IS NOT NULL
GROUP BY ROLLUP (year, quarter, country, product_name)
HAVING count(*) > 0
