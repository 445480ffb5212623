SELECT
    as_of_month,
    dimension,
    subject,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent
FROM (SELECT DISTINCT date_trunc('month', posted_at)::DATE AS as_of_month FROM clean)
JOIN (
    SELECT
        posted_at,
        is_fraud,
        unnest(['category', 'state', 'hour']) AS dimension,
        unnest([category, state, hour::TEXT]) AS subject
    FROM clean
) ON date_trunc('month', posted_at) <= as_of_month
WHERE subject IS NOT NULL
GROUP BY ALL
