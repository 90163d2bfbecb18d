-- uses: star
SELECT year, month, quarter, round(sum(value), 2)::DECIMAL(38, 2) AS monthly_revenue
FROM star
WHERE date IS NOT NULL
GROUP BY ALL
