-- uses: star, date_dim
WITH days AS (
    SELECT date, day_of_week, week_of_year, count(transaction_id) AS fact_rows, coalesce(sum(value), 0) AS exact
    FROM date_dim
    LEFT JOIN star USING (date)
    WHERE date BETWEEN (SELECT min(date) FROM star) AND (SELECT max(date) FROM star)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (exact),
    round(exact, 2)::DECIMAL(38, 2) AS revenue,
    round(sum(exact) OVER (ORDER BY date ROWS 6 PRECEDING), 2)::DECIMAL(38, 2) AS revenue_7_days,
    round(sum(exact) OVER (PARTITION BY year(date) ORDER BY date), 2)::DECIMAL(38, 2) AS revenue_year_to_date
FROM days
