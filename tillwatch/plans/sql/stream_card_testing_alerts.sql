SELECT
    large.txn_id,
    card_id,
    large.amt AS amount,
    probe.txn_id AS probe_txn_id,
    date_diff('second', probe.ts, large.ts) AS gap_seconds
FROM card_events AS large JOIN card_events AS probe USING (card_id)
WHERE large.amt >= 500 AND probe.amt < 10 AND gap_seconds BETWEEN 0 AND 3600
QUALIFY row_number() OVER (PARTITION BY large.txn_id ORDER BY probe.ts DESC, probe.txn_id DESC) = 1
