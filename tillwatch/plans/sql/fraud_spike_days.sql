WITH daily AS (
    SELECT state, txn_date, count(*) AS transactions, sum(fraud)::BIGINT AS frauds FROM timed_once GROUP BY ALL
)
SELECT today.*, coalesce(sum(earlier.frauds), 0)::BIGINT AS prior_frauds
FROM daily AS today
LEFT JOIN daily AS earlier ON earlier.state = today.state AND today.txn_date - earlier.txn_date BETWEEN 1 AND 28
WHERE today.frauds >= 3 AND today.txn_date - (SELECT min(txn_date) FROM daily) >= 28
GROUP BY today.state, today.txn_date, today.transactions, today.frauds
HAVING 28 * today.frauds > 3 * prior_frauds
