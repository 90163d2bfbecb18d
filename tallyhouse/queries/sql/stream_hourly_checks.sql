WITH hours AS (
    SELECT
        date_trunc('hour', delivered_at) AS hour_start,
        count(*) AS row_count,
        count(*) - count(COLUMNS(['transaction_date', 'product_name', 'quantity', 'price', 'tax']))
    FROM transaction_feed
    GROUP BY hour_start
)
SELECT
    hour_start, field_name, row_count, failures,
    CASE WHEN failures > 20 THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (UNPIVOT hours ON COLUMNS(* EXCLUDE (hour_start, row_count)) INTO NAME field_name VALUE failures)
