-- uses: star, customer_dim
WITH totals AS (
    SELECT country, customer_id, round(sum(value), 2)::DECIMAL(38, 2) AS revenue FROM star WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id))::INT AS revenue_rank,
    customer_id, first_name, last_name, email, revenue
FROM totals
JOIN customer_dim ON id = customer_id
QUALIFY revenue_rank <= 10
