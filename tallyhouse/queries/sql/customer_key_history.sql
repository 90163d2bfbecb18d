-- uses: cleaned_sales
WITH ordered AS (
    SELECT
        raw.customer_id AS source_customer_id, customer_id, raw.load_timestamp AS landed_at,
        row_number() OVER landing AS place,
        customer_id IS DISTINCT FROM lag(customer_id) OVER landing AS opens
    FROM cleaned_sales
    WHERE NOT isnan(raw.customer_id)
    WINDOW landing AS (PARTITION BY raw.customer_id ORDER BY raw.load_timestamp, raw.transaction_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_customer_id ORDER BY place) AS version_no FROM ordered
)
SELECT
    source_customer_id, version_no, customer_id,
    min(landed_at) AS valid_from,
    lead(min(landed_at)) OVER (PARTITION BY source_customer_id ORDER BY version_no) AS valid_to,
    count(*) AS row_count
FROM numbered
GROUP BY source_customer_id, version_no, customer_id
