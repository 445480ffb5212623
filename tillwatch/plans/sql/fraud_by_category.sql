SELECT subject AS merchant_category, total_transactions, fraud_transactions, avg_amount, fraud_rate_percent
FROM rates
WHERE dimension = 'category'
ORDER BY rank
