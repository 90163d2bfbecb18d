-- uses: transaction_fct, changes = transaction_fct(merged_feed_rows)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transaction_fct), 'updated', 'inserted') AS merge_action
FROM changes
UNION ALL
SELECT *, 'kept' FROM transaction_fct ANTI JOIN changes USING (transaction_id)
