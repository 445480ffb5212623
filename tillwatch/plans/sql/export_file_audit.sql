SELECT
    files.file_id,
    (13 - coalesce(any_value(len(list_intersect(names, required))), 0))::INT AS missing_columns,
    count(line_no) AS data_lines,
    count(*) FILTER (len(fields) < coalesce(len(names), 0)) AS short_lines,
    count(*) FILTER (len(fields) > coalesce(len(names), 0)) AS long_lines,
    (SELECT count(*) FROM export_rows WHERE export_rows.file_id = files.file_id) AS clean_rows
FROM (SELECT DISTINCT file_id FROM export_lines) AS files
LEFT JOIN export_headers ON export_headers.file_id = files.file_id
LEFT JOIN export_fields ON export_fields.file_id = files.file_id AND line_no != 1
GROUP BY files.file_id
