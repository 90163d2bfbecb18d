-- uses: parse_dates
WITH lags AS (
    SELECT date_trunc('month', load_timestamp)::DATE AS load_month, load_timestamp::DATE - parsed_date AS days
    FROM customer_transactions
    JOIN parse_dates USING (transaction_id)
)
SELECT
    load_month,
    count(*) AS row_count,
    count(*) FILTER (days IS NULL) AS undated_rows,
    count(*) FILTER (days < 0) AS future_rows,
    count(*) FILTER (days IN (0, 1)) AS on_time_rows,
    count(*) FILTER (days BETWEEN 2 AND 30) AS late_rows,
    count(*) FILTER (days > 30) AS very_late_rows,
    (list(days ORDER BY days) FILTER (days >= 0))[(99 * count(*) FILTER (days >= 0) + 99) // 100]::INT AS p99_lag_days
FROM lags
GROUP BY load_month
