WITH placed AS (
    SELECT coalesce(region, 'unknown') AS region, state, is_fraud FROM clean LEFT JOIN state_regions USING (state)
)
SELECT
    'state' AS area_level,
    region,
    state,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
    sum(is_fraud) / nullif(sum(sum(is_fraud)) OVER (PARTITION BY region), 0) * 100 AS parent_share_percent
FROM placed
GROUP BY region, state
UNION ALL
SELECT
    'region', region, NULL, count(*), sum(is_fraud)::BIGINT, sum(is_fraud) / count(*) * 100,
    sum(is_fraud) / nullif(sum(sum(is_fraud)) OVER (), 0) * 100
FROM placed
GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(is_fraud)::BIGINT, sum(is_fraud) / count(*) * 100, NULL
FROM placed
HAVING count(*) > 0
