SELECT
    state,
    sum(n)::BIGINT AS total_transactions,
    sum(labels)::BIGINT AS fraud_transactions,
    count(*) AS cities,
    sum(residents)::BIGINT AS population,
    sum(labels) / nullif(sum(residents), 0) * 100000 AS frauds_per_100k
FROM (SELECT state, city, count(*) AS n, sum(is_fraud) AS labels, max(city_pop) AS residents FROM clean GROUP BY ALL)
GROUP BY state
HAVING sum(n) >= 20
