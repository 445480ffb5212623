SELECT
    count(*) AS total_records,
    count(*) FILTER (is_fraud = 1) AS fraud_records,
    coalesce(avg(fraud) * 100, 0) AS fraud_rate_percent
FROM clean
