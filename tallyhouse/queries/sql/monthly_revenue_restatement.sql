-- uses: transaction_fct, fct_incremental, date_dim
WITH sides AS (
    SELECT false AS merged, * FROM transaction_fct
    UNION ALL BY NAME
    SELECT true AS merged, * FROM fct_incremental
)
SELECT
    year_number AS year,
    month_of_year AS month,
    count(*) FILTER (NOT merged) AS rows_before,
    count(*) FILTER (merged) AS rows_after,
    round(sum(quantity * price::DECIMAL(38, 4)) FILTER (NOT merged), 2)::DECIMAL(38, 2) AS revenue_before,
    round(sum(quantity * price::DECIMAL(38, 4)) FILTER (merged), 2)::DECIMAL(38, 2) AS revenue_after,
    coalesce(revenue_after, 0) - coalesce(revenue_before, 0) AS revenue_change
FROM sides
JOIN date_dim ON date = transaction_date
GROUP BY year_number, month_of_year
HAVING rows_before <> rows_after OR revenue_before IS DISTINCT FROM revenue_after
