-- uses: transaction_fct, delta = cleaned_sales(landed_feed_rows)
WITH changes AS (
    SELECT d.transaction_id, customer_id, product_id, customer_location_id, transaction_date, quantity, price, tax
    FROM delta AS d
    QUALIFY row_number() OVER (PARTITION BY d.transaction_id ORDER BY raw.load_timestamp DESC, raw.transaction_id DESC) = 1
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_fct), 'updated', 'inserted') AS merge_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM transaction_fct ANTI JOIN changes USING (transaction_id)
