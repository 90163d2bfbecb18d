-- uses: production = warehouse_full_build, development = warehouse_full_build(landing_upsert)
SELECT
    'pro' AS target_name, p.schema_name, model_name,
    if(model_name = 'customer_transactions', d.row_count, p.row_count) AS row_count
FROM production AS p
JOIN development AS d USING (model_name)
UNION ALL
SELECT 'dev', 'analyst_' || schema_name, model_name, row_count FROM development
