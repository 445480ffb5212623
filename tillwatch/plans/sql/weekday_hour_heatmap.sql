WITH cells AS (
    SELECT
        (slot // 24 + 1)::INT AS weekday,
        (slot % 24)::INT AS hour,
        count(txn_id) AS total_transactions,
        coalesce(sum(is_fraud), 0)::BIGINT AS fraud_transactions,
        coalesce(sum(is_fraud) / count(txn_id) * 100, 0) AS fraud_rate_percent,
        total_transactions >= 10 AND fraud_rate_percent > 0 AS candidate
    FROM range(168) AS week (slot)
    LEFT JOIN timed ON slot = (isodow(ts) - 1) * 24 + hour(ts)
    GROUP BY slot
)
SELECT
    * EXCLUDE (candidate),
    candidate AND row_number() OVER (PARTITION BY weekday ORDER BY candidate DESC, fraud_rate_percent DESC, hour) = 1
        AS is_peak
FROM cells
