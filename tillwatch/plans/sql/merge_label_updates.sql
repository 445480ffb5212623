SELECT
    txn_id,
    own.is_fraud AS original_label,
    coalesce(verdict.is_fraud, own.is_fraud) AS is_fraud,
    coalesce(verdict.is_fraud, own.is_fraud) IS DISTINCT FROM own.is_fraud AS changed,
    update_id,
    reported_at
FROM (SELECT DISTINCT txn_id, is_fraud FROM card_transactions) AS own
LEFT JOIN standing_verdicts AS verdict USING (txn_id)
