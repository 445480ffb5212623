SELECT
    category AS merchant_category,
    state,
    hour,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
    avg(amt) AS avg_amount
FROM clean
GROUP BY CUBE (category, state, hour)
HAVING count(*) > 0 AND (grouping(hour) = 1 OR count(hour) > 0)
