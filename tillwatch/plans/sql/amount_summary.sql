SELECT
    is_fraud,
    if(is_fraud = 1, 'Fraudulent', 'Legitimate') AS fraud_type,
    upper(fraud_type) AS fraud_status,
    avg(amt) AS avg_amount,
    list_sort(list(amt))[(count(*) + 1) // 2] AS median_amount,
    count(*) AS transaction_count
FROM clean
GROUP BY is_fraud
