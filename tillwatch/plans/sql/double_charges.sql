SELECT
    txn_id,
    lag(txn_id) OVER alike AS previous_txn_id,
    card_id,
    merchant_id,
    amt AS amount,
    date_diff('second', lag(ts) OVER alike, ts) AS gap_seconds
FROM card_events
WHERE merchant_id IS NOT NULL
WINDOW alike AS (PARTITION BY card_id, merchant_id, amt ORDER BY ts, txn_id)
QUALIFY gap_seconds <= 300
