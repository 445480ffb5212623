SELECT amount_range, is_fraud, count(*) AS transaction_count
FROM clean
GROUP BY ALL
ORDER BY amount_range, is_fraud
