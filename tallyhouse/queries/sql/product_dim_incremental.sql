-- uses: product_dim, changes = product_dim(merged_feed_rows)
SELECT *, if(id IN (SELECT id FROM product_dim), 'updated', 'inserted') AS merge_action FROM changes
UNION ALL
SELECT *, 'kept' FROM product_dim ANTI JOIN changes USING (id)
