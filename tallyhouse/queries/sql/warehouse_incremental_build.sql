-- uses: warehouse_full_build, built_keys, merged_keys
-- uses: delta = built_keys(merged_feed_rows), landed = built_keys(landing_upsert)
WITH written AS (
    SELECT * FROM delta WHERE model_name <> 'missing_quantity'
    UNION ALL
    SELECT * FROM landed WHERE model_name = 'missing_quantity'
)
SELECT
    model_name,
    (SELECT count(*) FROM built_keys WHERE model_name = m.model_name) AS rows_before,
    (SELECT count(*) FROM (FROM written EXCEPT FROM built_keys) WHERE model_name = m.model_name) AS keys_inserted,
    (SELECT count(*) FROM (FROM written INTERSECT FROM built_keys) WHERE model_name = m.model_name) AS keys_updated,
    (SELECT count(*) FROM merged_keys WHERE model_name = m.model_name) AS rows_after
FROM warehouse_full_build AS m
WHERE materialization = 'incremental'
