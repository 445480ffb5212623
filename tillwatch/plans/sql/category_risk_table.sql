SELECT rank, subject AS merchant_category, fraud_rate_percent, total_transactions, risk_level
FROM rates
WHERE dimension = 'category' AND rank <= 10
