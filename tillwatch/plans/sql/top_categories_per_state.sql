SELECT
    state,
    (row_number() OVER (PARTITION BY state ORDER BY sum(is_fraud) / count(*) * 100 DESC, category))::INT AS rank,
    category AS merchant_category,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
    CASE WHEN fraud_rate_percent > 1.0 THEN 'HIGH' WHEN fraud_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level
FROM clean
GROUP BY state, category
HAVING count(*) >= 10
QUALIFY rank <= 3
