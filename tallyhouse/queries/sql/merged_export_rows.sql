-- The new landing rows that win their surrogate key.
-- uses: delta = cleaned_sales(new_export_rows)
SELECT raw.* FROM delta AS d
QUALIFY row_number() OVER (PARTITION BY d.transaction_id ORDER BY raw.load_timestamp DESC, raw.transaction_id DESC) = 1
