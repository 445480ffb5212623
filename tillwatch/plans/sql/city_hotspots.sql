SELECT * FROM (
    SELECT
        state,
        city,
        count(*) AS total_transactions,
        sum(is_fraud)::BIGINT AS fraud_transactions,
        sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
        fraud_rate_percent / (SELECT nullif(sum(is_fraud) / count(*) * 100, 0) FROM clean) AS lift,
        count(DISTINCT card_id) FILTER (is_fraud = 1) AS fraud_cards
    FROM clean
    WHERE city IS NOT NULL
    GROUP BY state, city
)
WHERE total_transactions >= 20 AND lift >= 2
