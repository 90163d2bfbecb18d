-- uses: silver_transaction, changes = silver_transaction(merged_feed_rows)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM silver_transaction), 'updated', 'inserted') AS merge_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM silver_transaction ANTI JOIN changes USING (transaction_id)
