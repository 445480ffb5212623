SELECT
    state,
    date_trunc('hour', ts) AS window_start,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent
FROM timed
WHERE posted_at <= ts + INTERVAL 24 HOURS
GROUP BY ALL
