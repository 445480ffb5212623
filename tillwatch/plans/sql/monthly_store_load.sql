SELECT
    txn_month,
    count(*) AS transactions,
    sum(fraud)::BIGINT AS frauds,
    sum(amt) AS total_amount,
    count(*) FILTER (date_trunc('month', posted_at) > txn_month) AS late_transactions
FROM once
GROUP BY txn_month
