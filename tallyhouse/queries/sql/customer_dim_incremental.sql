-- uses: customer_dim, changes = customer_dim(merged_feed_rows)
SELECT *, if(id IN (SELECT id FROM customer_dim), 'updated', 'inserted') AS merge_action FROM changes
UNION ALL
SELECT *, 'kept' FROM customer_dim ANTI JOIN changes USING (id)
