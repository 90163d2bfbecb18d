SELECT
    *,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS data_line_no,
    if(data_line_no = 0, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS terminated,
    CASE WHEN regexp_full_match(terminated, '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
    ) END AS cells
FROM csv_lines
WHERE line_text <> ''
