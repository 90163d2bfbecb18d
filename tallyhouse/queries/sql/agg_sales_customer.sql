-- uses: star
SELECT customer_id, round(sum(value), 2)::DECIMAL(38, 2) AS revenue FROM star GROUP BY ALL
