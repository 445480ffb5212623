SELECT rank, subject AS state, fraud_rate_percent, total_transactions
FROM rates
WHERE dimension = 'state' AND rank <= 10
