-- uses: judged_lines, csv_headers
SELECT
    file_id,
    file_name,
    count(line_no) - count(reason) AS accepted_rows,
    count(reason) AS rejected_rows,
    greatest(
        count(line_no) FILTER (reason IS NULL AND transaction_date IS NULL AND 'transaction_date' IN h.names),
        count(line_no) FILTER (reason IS NULL AND product_name IS NULL AND 'product_name' IN h.names),
        count(line_no) FILTER (reason IS NULL AND quantity IS NULL AND 'quantity' IN h.names),
        count(line_no) FILTER (reason IS NULL AND price IS NULL AND 'price' IN h.names),
        count(line_no) FILTER (reason IS NULL AND tax IS NULL AND 'tax' IN h.names)
    ) AS worst_nulls,
    CASE WHEN valid IS NOT TRUE OR worst_nulls > 20 THEN 'error' WHEN worst_nulls + rejected_rows > 0 THEN 'warn' ELSE 'pass' END AS status
FROM csv_files
LEFT JOIN csv_headers AS h USING (file_id)
LEFT JOIN judged_lines USING (file_id)
GROUP BY file_id, file_name, valid
