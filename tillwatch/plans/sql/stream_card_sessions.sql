WITH gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY card_id ORDER BY ts, txn_id), ts) AS gap FROM card_events
)
SELECT
    card_id,
    min(ts) AS start_time,
    max(ts) AS end_time,
    count(*) AS transactions,
    sum(fraud)::BIGINT AS frauds,
    sum(amt) AS total_amount
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY card_id ORDER BY ts, txn_id) AS session_no FROM gaps)
GROUP BY card_id, session_no
