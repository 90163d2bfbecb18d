WITH texts AS (SELECT * EXCLUDE (customer_id, quantity, load_timestamp) FROM customer_transactions),
fields AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM texts) ON COLUMNS(*) INTO NAME field_name VALUE null_count),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY field_name, cell) AS copies
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME field_name VALUE cell)
)
SELECT
    field_name,
    null_count + count(cell) AS row_count,
    null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value,
    max(copies) AS top_count
FROM fields
LEFT JOIN cells USING (field_name)
GROUP BY field_name, null_count
