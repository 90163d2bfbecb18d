-- uses: transaction_fct, changes = transaction_fct(merged_export_rows)
SELECT * FROM changes
UNION ALL
SELECT * FROM transaction_fct ANTI JOIN changes USING (transaction_id)
