SELECT txn_id, card_id, ts AS event_time, category AS merchant_category, amt AS amount, state, is_fraud, posted_at
FROM once
