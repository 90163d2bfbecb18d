-- uses: date_dim, star
SELECT d.*, count(s.transaction_id) AS fact_rows
FROM date_dim AS d
LEFT JOIN star AS s ON s.date IS NOT DISTINCT FROM d.date
GROUP BY ALL
