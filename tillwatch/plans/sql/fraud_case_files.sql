WITH labelled AS (
    SELECT card_events.*, coalesce(standing_verdicts.is_fraud, card_events.is_fraud) AS standing_label
    FROM card_events LEFT JOIN standing_verdicts USING (txn_id)
)
SELECT
    card_id,
    row_number() OVER (PARTITION BY card_id ORDER BY ts, txn_id) AS position,
    txn_id,
    ts AS event_time,
    amt AS amount,
    merchant_name,
    standing_label,
    (SELECT count(DISTINCT update_id) FROM label_updates WHERE txn_id = purchase.txn_id) AS verdicts
FROM labelled AS purchase LEFT JOIN merchants USING (merchant_id)
WHERE EXISTS (
    FROM labelled AS other
    WHERE other.card_id = purchase.card_id AND other.standing_label = 1
        AND other.ts BETWEEN purchase.ts - INTERVAL 24 HOURS AND purchase.ts + INTERVAL 24 HOURS
)
