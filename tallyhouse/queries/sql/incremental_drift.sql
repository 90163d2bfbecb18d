-- uses: fct_incremental, rebuilt = transaction_fct(landing_upsert)
WITH merged AS (SELECT * EXCLUDE (merge_action) FROM fct_incremental),
differing AS ((FROM merged EXCEPT ALL FROM rebuilt) UNION ALL (FROM rebuilt EXCEPT ALL FROM merged)),
sides AS (SELECT true AS is_stored, * FROM merged UNION ALL SELECT false, * FROM rebuilt)
SELECT
    transaction_id,
    CASE WHEN bool_and(is_stored) THEN 'stale' WHEN bool_or(is_stored) THEN 'different' ELSE 'missing' END AS drift_kind,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS rebuilt_rows,
    round(sum(quantity * price::DECIMAL(38, 4)) FILTER (is_stored), 2)::DECIMAL(38, 2) AS stored_revenue,
    round(sum(quantity * price::DECIMAL(38, 4)) FILTER (NOT is_stored), 2)::DECIMAL(38, 2) AS rebuilt_revenue
FROM sides SEMI JOIN differing USING (transaction_id)
GROUP BY transaction_id
