WITH monthly AS (
    SELECT
        category AS merchant_category,
        txn_month,
        count(*) AS total_transactions,
        sum(is_fraud)::BIGINT AS fraud_transactions,
        sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
        (row_number() OVER (PARTITION BY txn_month ORDER BY fraud_rate_percent DESC, category))::INT AS rank,
        CASE WHEN fraud_rate_percent > 1.0 THEN 'HIGH' WHEN fraud_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END
            AS risk_level
    FROM timed
    GROUP BY category, txn_month
    HAVING count(*) >= 10
)
SELECT this.*, earlier.rank AS previous_rank, earlier.risk_level AS previous_risk_level
FROM monthly AS this
LEFT JOIN monthly AS earlier
    ON earlier.merchant_category = this.merchant_category AND earlier.txn_month + INTERVAL 1 MONTH = this.txn_month
