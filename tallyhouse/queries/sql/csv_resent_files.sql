SELECT
    file_id, file_name, received_at, len(lines) AS line_count,
    first_value(file_id) OVER copies AS original_file_id,
    first_value(received_at) OVER copies AS original_received_at
FROM csv_files
JOIN (SELECT file_id, list((line_no, line_text) ORDER BY line_no) AS lines FROM csv_lines GROUP BY ALL) USING (file_id)
WINDOW copies AS (PARTITION BY lines ORDER BY received_at, file_id)
QUALIFY file_id <> original_file_id
