SELECT
    posted_at::DATE AS posted_date,
    count(*) AS delivered_rows,
    count(*) - count(DISTINCT txn_id) AS repeated_rows,
    count(DISTINCT txn_id) FILTER (txn_id NOT IN (SELECT txn_id FROM clean)) AS rejected_transactions,
    count(DISTINCT txn_id) FILTER (ts IS NULL) AS untimed_transactions,
    count(DISTINCT txn_id) FILTER (posted_at > ts + INTERVAL 24 HOURS) AS late_transactions
FROM feed
GROUP BY posted_date
