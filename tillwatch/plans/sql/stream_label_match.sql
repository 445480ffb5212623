SELECT DISTINCT
    update_id,
    txn_id,
    category AS merchant_category,
    amt AS amount,
    timed_once.is_fraud AS original_label,
    label_updates.is_fraud AS reported_label,
    date_diff('second', ts, reported_at) AS delay_seconds
FROM timed_once JOIN label_updates USING (txn_id)
WHERE label_updates.is_fraud IS NOT NULL AND reported_at BETWEEN ts AND ts + INTERVAL 1440 HOURS
