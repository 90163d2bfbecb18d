-- uses: star
SELECT year, month, quarter, count(*) AS fact_rows, round(sum(value), 2)::DECIMAL(38, 2) AS monthly_revenue
FROM star
GROUP BY ALL
