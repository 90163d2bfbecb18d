-- uses: location_dim, changes = location_dim(merged_feed_rows)
SELECT *, if(id IN (SELECT id FROM location_dim), 'updated', 'inserted') AS merge_action FROM changes
UNION ALL
SELECT *, 'kept' FROM location_dim ANTI JOIN changes USING (id)
