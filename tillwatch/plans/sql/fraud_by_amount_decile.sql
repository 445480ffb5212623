SELECT
    decile,
    min(amt) AS min_amount,
    max(amt) AS max_amount,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY amt) - 1) // count(*) OVER ())::INT AS decile FROM clean)
GROUP BY decile
