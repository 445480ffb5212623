SELECT
    subject::INT AS hour,
    total_transactions,
    fraud_transactions,
    fraud_rate_percent,
    subject || ':00' AS hour_label,
    printf('%.2f%%', fraud_rate_percent) AS rate_label,
    format('{:,}', total_transactions) AS count_label
FROM rates
WHERE dimension = 'hour' AND total_transactions >= 10
ORDER BY hour
