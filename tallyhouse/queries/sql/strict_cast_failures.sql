-- uses: parse_dates, parse_numbers
WITH judged AS (
    SELECT t.*, outcome, quantity_kind, price_kind, tax_kind
    FROM customer_transactions AS t
    JOIN parse_dates USING (transaction_id)
    JOIN parse_numbers USING (transaction_id)
)
SELECT transaction_id, 'quantity' AS field_name, NULL AS raw_text, quantity AS raw_number FROM judged WHERE quantity_kind = 'invalid'
UNION ALL SELECT transaction_id, 'transaction_date', transaction_date, NULL FROM judged WHERE outcome = 'invalid'
UNION ALL SELECT transaction_id, 'price', price, NULL FROM judged WHERE price_kind = 'invalid'
UNION ALL SELECT transaction_id, 'tax', tax, NULL FROM judged WHERE tax_kind = 'invalid'
