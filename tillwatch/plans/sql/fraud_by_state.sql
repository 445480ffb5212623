SELECT
    state,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
    avg(city_pop) AS avg_city_population
FROM clean
GROUP BY state
HAVING count(*) >= 20
ORDER BY fraud_rate_percent DESC, state
