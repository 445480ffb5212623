SELECT subject::INT AS hour, total_transactions, fraud_transactions, fraud_rate_percent
FROM rates
WHERE dimension = 'hour' AND total_transactions >= 10 AND fraud_rate_percent > 0
ORDER BY fraud_rate_percent DESC, hour
LIMIT 1
