-- uses: star
SELECT country, round(sum(value), 2)::DECIMAL(38, 2) AS monthly_revenue FROM star GROUP BY ALL
