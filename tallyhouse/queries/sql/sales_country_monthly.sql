-- uses: star
WITH months AS (
    SELECT country, year, month, round(sum(value), 2)::DECIMAL(38, 2) AS revenue, round(sum(tax), 2)::DECIMAL(38, 2) AS tax_total
    FROM star
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, pm.revenue AS previous_month_revenue, py.revenue AS previous_year_revenue
FROM months AS m
LEFT JOIN months AS pm ON pm.country IS NOT DISTINCT FROM m.country AND pm.year * 12 + pm.month = m.year * 12 + m.month - 1
LEFT JOIN months AS py ON py.country IS NOT DISTINCT FROM m.country AND py.year = m.year - 1 AND py.month = m.month
