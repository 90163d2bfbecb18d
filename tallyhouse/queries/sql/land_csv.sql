-- uses: judged_lines
SELECT * EXCLUDE (line_no, line_text, names, reason)
FROM judged_lines
WHERE reason IS NULL OR reason IN ('null_key', 'too_long')
