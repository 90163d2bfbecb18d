-- uses: judged_lines
SELECT j.* EXCLUDE (line_no, line_text, names, reason), received_at AS load_timestamp
FROM judged_lines AS j
JOIN csv_files USING (file_id)
WHERE reason IS NULL
