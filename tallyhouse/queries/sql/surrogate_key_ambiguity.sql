-- uses: cleaned_sales
SELECT key_kind, id, count(DISTINCT parts) AS variant_count, count(*) AS row_count
FROM (
    SELECT 'customer', customer_id, [customer_first_name, customer_last_name, customer_email, customer_phone] FROM cleaned_sales
    UNION ALL
    SELECT 'location', customer_location_id, [customer_city, customer_country] FROM cleaned_sales
) AS keyed(key_kind, id, parts)
GROUP BY ALL
HAVING variant_count > 1
