SELECT
    subject AS merchant_category, total_transactions, fraud_transactions, fraud_rate_percent, avg_amount, risk_level,
    rank
FROM rates
WHERE dimension = 'category'
