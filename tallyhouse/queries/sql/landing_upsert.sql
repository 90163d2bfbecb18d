-- uses: landed_feed_rows
SELECT * FROM landed_feed_rows
UNION ALL
SELECT * FROM customer_transactions ANTI JOIN landed_feed_rows USING (transaction_id)
