-- uses: length_violations
SELECT DISTINCT * FROM transaction_feed ANTI JOIN length_violations USING (feed_id) WHERE transaction_id IS NOT NULL
