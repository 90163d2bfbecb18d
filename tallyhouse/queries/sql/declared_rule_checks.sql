WITH tagged AS (
    SELECT 'customer_transactions' AS source_name, * FROM customer_transactions
    UNION ALL BY NAME
    SELECT 'transaction_feed' AS source_name, * FROM transaction_feed
),
typed AS (
    SELECT 'customer_transactions' AS source_name, typeof(any_value(COLUMNS(*))) FROM customer_transactions
    UNION ALL BY NAME
    SELECT 'transaction_feed' AS source_name, typeof(any_value(COLUMNS(*))) FROM transaction_feed
),
fields AS (UNPIVOT typed ON COLUMNS(* EXCLUDE source_name) INTO NAME field_name VALUE field_type),
cells AS (
    SELECT source_name, field_name, if(field_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS text, count(*) AS copies
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM tagged) ON COLUMNS(* EXCLUDE source_name) INTO NAME field_name VALUE cell)
    JOIN fields USING (source_name, field_name)
    GROUP BY ALL
),
counted AS (
    SELECT
        r.rule_id,
        coalesce(sum(c.copies), 0) AS filled,
        count(*) FILTER (c.copies > 1) AS repeated,
        coalesce(sum(c.copies) FILTER (p.text IS NULL), 0) AS orphaned
    FROM check_rules AS r
    LEFT JOIN cells AS c USING (source_name, field_name)
    LEFT JOIN cells AS p ON p.source_name = r.parent_source AND p.field_name = r.parent_field AND p.text = c.text
    GROUP BY ALL
)
SELECT
    rule_id,
    CASE
        WHEN f.field_type IS NULL THEN NULL
        WHEN check_kind = 'not_null' THEN coalesce(sizes.row_count, 0) - filled
        WHEN check_kind = 'unique' THEN repeated
        WHEN check_kind = 'relationships' AND f.field_type = p.field_type THEN orphaned
    END::BIGINT AS failures,
    CASE
        WHEN failures IS NULL THEN 'invalid'
        WHEN failures > coalesce(error_over, 0) THEN 'error'
        WHEN failures > 0 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM check_rules AS r
JOIN counted USING (rule_id)
LEFT JOIN (SELECT source_name, count(*) AS row_count FROM tagged GROUP BY ALL) AS sizes USING (source_name)
LEFT JOIN fields AS f USING (source_name, field_name)
LEFT JOIN fields AS p ON p.source_name = r.parent_source AND p.field_name = r.parent_field
