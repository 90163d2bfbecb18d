-- uses: warehouse_full_build, quality_report
WITH RECURSIVE feeds(upstream, model_name) AS (
    SELECT 'customer_transactions', unnest(['missing_quantity', 'transaction'])
    UNION ALL SELECT 'transaction', unnest(['transaction_fct', 'customer_dim', 'location_dim', 'product_dim'])
    UNION ALL SELECT unnest(['transaction_fct', 'date_dim']), 'agg_sales_monthly'
    UNION ALL SELECT unnest(['transaction_fct', 'customer_dim']), 'agg_sales_customer'
    UNION ALL SELECT unnest(['transaction_fct', 'location_dim']), 'agg_sales_country'
),
gates(gate_from, lenient) AS (VALUES ('bronze', []), ('silver', ['bronze']), ('gold', ['bronze', 'silver'])),
graded AS (
    SELECT
        gate_from,
        model_name,
        count(*) FILTER (failures > 0)::INT AS failed,
        bool_or(status = 'error' AND NOT list_contains(lenient, layer)) AS stops
    FROM gates, warehouse_full_build
    LEFT JOIN quality_report USING (model_name)
    GROUP BY ALL
),
skipped AS (
    SELECT gate_from, feeds.model_name FROM graded JOIN feeds ON upstream = graded.model_name WHERE stops
    UNION
    SELECT gate_from, feeds.model_name FROM skipped JOIN feeds ON upstream = skipped.model_name
)
SELECT gate_from, model_name, CASE WHEN stops THEN 'error' WHEN failed > 0 THEN 'warn' ELSE 'pass' END AS status, failed AS failed_checks
FROM graded ANTI JOIN skipped USING (gate_from, model_name)
UNION ALL
SELECT *, 'skipped', NULL FROM skipped
