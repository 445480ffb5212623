SELECT subject::INT AS hour, total_transactions, fraud_transactions, fraud_rate_percent
FROM rates
WHERE dimension = 'hour'
ORDER BY hour
