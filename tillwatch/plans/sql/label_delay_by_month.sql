SELECT
    txn_month,
    count(*) AS reported_transactions,
    list_sort(list(delay))[(count(*) + 1) // 2]::INT AS median_delay_days,
    list_sort(list(delay))[(9 * count(*) + 9) // 10]::INT AS p90_delay_days,
    count(*) FILTER (delay <= 30) / count(*) * 100 AS within_30_days_percent
FROM (
    SELECT txn_month, min(reported_at)::DATE - txn_date AS delay
    FROM timed_once JOIN label_updates USING (txn_id)
    WHERE label_updates.is_fraud = 1
    GROUP BY txn_id, txn_month, txn_date
)
GROUP BY txn_month
