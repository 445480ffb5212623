WITH rated AS (
    SELECT
        merchant_id,
        count(*) AS transactions,
        sum(fraud)::BIGINT AS frauds,
        (frauds + 100 * (SELECT sum(fraud) / count(*) FROM clean WHERE merchant_id IS NOT NULL))
            / (transactions + 100) * 100 AS rate
    FROM clean
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
    HAVING count(*) >= 10
)
SELECT
    merchant_id,
    merchant_name,
    transactions,
    frauds,
    rate AS smoothed_rate_percent,
    row_number() OVER (ORDER BY rate DESC, merchant_id) AS rank,
    CASE WHEN rate > 1.0 THEN 'HIGH' WHEN rate > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM rated LEFT JOIN merchants USING (merchant_id)
