SELECT
    state,
    count(*) AS transactions,
    sum(fraud)::BIGINT AS frauds,
    sum(share) AS expected_frauds,
    sum(fraud) / nullif(sum(share), 0) AS risk_ratio
FROM (SELECT *, avg(fraud) OVER (PARTITION BY category, band) AS share FROM clean)
GROUP BY state
HAVING count(*) >= 20
