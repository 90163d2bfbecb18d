-- uses: split_lines
WITH chunks AS (
    SELECT
        file_id,
        (data_line_no + 9) // 10 AS chunk_no,
        count(*)::INT AS row_count,
        string_agg(line_text, chr(10) ORDER BY line_no) AS lines
    FROM split_lines
    GROUP BY ALL
)
SELECT
    file_id,
    c.chunk_no,
    regexp_replace(file_name, '\.csv$', '') || '__chunk_' || c.chunk_no || '.csv' AS chunk_name,
    c.row_count,
    header.lines || chr(10) || c.lines AS chunk_text
FROM chunks AS c
JOIN chunks AS header USING (file_id)
JOIN csv_files USING (file_id)
WHERE header.chunk_no = 0 AND c.chunk_no > 0
