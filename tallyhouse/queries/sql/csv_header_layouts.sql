-- uses: split_lines, csv_headers
SELECT
    terminated[:-2] AS header_text,
    valid AS valid_header,
    count(*) AS file_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM split_lines
JOIN csv_headers USING (file_id)
JOIN csv_files USING (file_id)
WHERE data_line_no = 0
GROUP BY ALL
