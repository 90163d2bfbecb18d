WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2050-12-31', INTERVAL 1 DAY) || [NULL])::DATE AS date
)
SELECT
    date,
    day(date)::INT AS day_of_month,
    month(date)::INT AS month_of_year,
    year(date)::INT AS year_number,
    dayname(date) AS day_of_week,
    ((dayofyear(date) + 6) // 7)::INT AS week_of_year,
    quarter(date)::INT AS quarter_of_year
FROM days
