WITH gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY card_id ORDER BY ts, txn_id), ts) AS gap
    FROM card_events
    WHERE is_fraud = 1
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (gap > 48 * 3600) OVER (PARTITION BY card_id ORDER BY ts, txn_id))::INT AS episode_no
    FROM gaps
)
SELECT
    card_id,
    episode_no,
    min(ts) AS start_time,
    max(ts) AS end_time,
    count(*) AS frauds,
    sum(amt) AS loss_amount,
    first(amt ORDER BY ts, txn_id) AS first_amount,
    count(DISTINCT merchant_id) AS merchant_count
FROM numbered
GROUP BY card_id, episode_no
