-- uses: parse_numbers
SELECT t.quantity AS raw_quantity, n.quantity, count(*) AS row_count
FROM customer_transactions AS t
JOIN parse_numbers AS n USING (transaction_id)
WHERE t.quantity IS DISTINCT FROM n.quantity
GROUP BY ALL
