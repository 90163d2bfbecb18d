-- uses: cleaned_sales, customer_identity_clusters
SELECT
    identity_id, member_count, count(*) AS fact_rows, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    round(sum(quantity * price::DECIMAL(38, 4)), 2)::DECIMAL(38, 2) AS revenue,
    any_value(customer_email ORDER BY raw.load_timestamp DESC, raw.transaction_id DESC) AS latest_email
FROM cleaned_sales
JOIN customer_identity_clusters USING (customer_id)
GROUP BY ALL
