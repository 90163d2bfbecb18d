-- uses: warehouse_full_build, merged_keys, rebuilt = built_keys(landing_upsert)
SELECT
    model_name,
    (SELECT count(*) FROM merged_keys WHERE model_name = m.model_name) AS rows_before,
    (SELECT count(*) FROM rebuilt WHERE model_name = m.model_name) AS rows_after,
    (SELECT count(*) FROM (FROM merged_keys EXCEPT FROM rebuilt) WHERE model_name = m.model_name) AS keys_dropped,
    (SELECT count(*) FROM (FROM rebuilt EXCEPT FROM merged_keys) WHERE model_name = m.model_name) AS keys_added
FROM warehouse_full_build AS m
WHERE materialization = 'incremental'
