SELECT
    file_id,
    count(*) AS data_lines,
    count(*) FILTER (in_file > 1) AS repeated_in_file,
    count(*) FILTER (in_file = 1 AND overall > 1) AS seen_in_earlier_file,
    count(*) FILTER (overall = 1) AS new_lines
FROM (
    SELECT
        file_id,
        row_number() OVER (PARTITION BY line_text, file_id ORDER BY line_no) AS in_file,
        row_number() OVER (PARTITION BY line_text ORDER BY file_id, line_no) AS overall
    FROM export_lines
    WHERE line_no != 1 AND line_text != ''
)
GROUP BY file_id
