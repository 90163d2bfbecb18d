-- uses: cleaned_sales
WITH pairs AS (
    SELECT
        raw.customer_id AS source_customer_id, customer_id, count(*) AS row_count,
        min(raw.load_timestamp) AS first_loaded, max(raw.load_timestamp) AS last_loaded
    FROM cleaned_sales
    WHERE NOT isnan(raw.customer_id)
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER (PARTITION BY source_customer_id) AS keys_for_source_id,
    count(*) OVER (PARTITION BY customer_id) AS source_ids_for_key
FROM pairs
