-- uses: cleaned_sales
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY raw.load_timestamp DESC, raw.transaction_id DESC) AS place
    FROM cleaned_sales
)
SELECT
    transaction_id,
    count(*) AS row_count,
    count(DISTINCT (customer_location_id, quantity, price, tax)) AS variant_count,
    min(raw.transaction_id) FILTER (place = 1) AS kept_source_id,
    round(sum(quantity * price::DECIMAL(38, 4)) FILTER (place > 1), 2)::DECIMAL(38, 2) AS revenue_at_risk
FROM ranked
GROUP BY transaction_id
HAVING count(*) > 1
