SELECT upload_id, file_name, coalesce(any_value(r.status), 'empty') AS status, count(line_no) AS data_rows,
       min(if(fault = 2, header_line, line_no)) FILTER (fault = file_fault) AS first_bad_line,
       count(*) FILTER (is_inserted) AS inserted, count(*) FILTER (r.status = 'ok' AND NOT is_inserted) AS skipped
FROM (SELECT DISTINCT upload_id, file_name FROM inventory_lines)
LEFT JOIN ${uploaded_rows} r USING (upload_id, file_name)
WHERE file_name IN ('advertisers.csv', 'campaigns.csv', 'creatives.csv')
GROUP BY upload_id, file_name
