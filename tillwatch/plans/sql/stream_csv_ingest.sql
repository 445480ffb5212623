SELECT file_id, count(*) AS total_records, count(*) FILTER (is_fraud = 1) AS fraud_records, sum(amount) AS total_amount
FROM export_rows
GROUP BY file_id
