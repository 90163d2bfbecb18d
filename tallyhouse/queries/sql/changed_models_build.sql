-- uses: warehouse_full_build, quality_report, transaction_fct, star
WITH changed_star AS (SELECT DISTINCT * FROM star),
sides AS (SELECT false AS is_dev, * FROM star UNION ALL SELECT true, * FROM changed_star),
model_rows(model_name, is_dev, content) AS (
    SELECT 'transaction_fct', is_dev,
        (transaction_id, customer_id, product_id, customer_location_id, transaction_date, quantity, price, tax)::VARCHAR
    FROM sides
    UNION ALL
    SELECT 'agg_sales_monthly', is_dev, (year, month, round(sum(value), 2))::VARCHAR
    FROM sides WHERE date IS NOT NULL GROUP BY is_dev, year, month
    UNION ALL
    SELECT 'agg_sales_customer', is_dev, (customer_id, round(sum(value), 2))::VARCHAR FROM sides GROUP BY is_dev, customer_id
    UNION ALL
    SELECT 'agg_sales_country', is_dev, (md5(country), round(sum(value), 2))::VARCHAR FROM sides GROUP BY is_dev, country
),
copies AS (
    SELECT model_name, count(*) FILTER (NOT is_dev) AS pro, count(*) FILTER (is_dev) AS dev
    FROM model_rows GROUP BY model_name, content
),
-- Dropping repeats changes which checks fail only for the uniqueness of the facts' key.
failing AS (
    SELECT model_name FROM quality_report
    WHERE failures > 0 AND (
        (model_name, check_kind) <> ('transaction_fct', 'unique')
        OR (SELECT count(*) > count(DISTINCT transaction_id) FROM changed_star)
    )
)
SELECT
    model_name, 'built' AS action, row_count AS pro_rows, coalesce(sum(dev), 0)::BIGINT AS dev_rows,
    sum(greatest(pro - dev, 0))::BIGINT AS rows_removed, sum(greatest(dev - pro, 0))::BIGINT AS rows_added,
    (SELECT count(*) FROM failing WHERE model_name = m.model_name)::INT AS failed_checks
FROM warehouse_full_build AS m LEFT JOIN copies USING (model_name)
WHERE model_name = 'transaction_fct' OR schema_name = 'data_marts'
GROUP BY m.model_name, row_count
UNION ALL
SELECT model_name, 'deferred', row_count, NULL, NULL, NULL, NULL FROM warehouse_full_build
WHERE model_name <> 'transaction_fct' AND schema_name <> 'data_marts'
