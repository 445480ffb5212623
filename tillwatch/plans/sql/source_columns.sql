SELECT file_id, (place - 1)::INT AS position, coalesce(nullif(fields[place], ''), '_c' || (place - 1)) AS column_name
FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM export_fields WHERE line_no = 1)
