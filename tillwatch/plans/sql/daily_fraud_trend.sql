WITH calendar AS (
    SELECT
        category,
        unnest((SELECT generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY) FROM timed))::DATE AS txn_date
    FROM (SELECT category FROM timed GROUP BY category HAVING count(*) >= 10)
)
SELECT
    category AS merchant_category,
    txn_date,
    count(txn_id) AS total_transactions,
    coalesce(sum(is_fraud), 0)::BIGINT AS fraud_transactions,
    coalesce(sum(is_fraud) / count(txn_id) * 100, 0) AS fraud_rate_percent,
    coalesce(sum(sum(is_fraud)) OVER week / sum(count(txn_id)) OVER week * 100, 0) AS rate_7d_percent
FROM calendar LEFT JOIN timed USING (category, txn_date)
GROUP BY category, txn_date
WINDOW week AS (PARTITION BY category ORDER BY txn_date ROWS 6 PRECEDING)
