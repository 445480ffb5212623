SELECT txn_id, card_id, category AS merchant_category, amt AS amount, state, is_fraud
FROM clean
WHERE ('0x' || left(md5('42:' || card_id), 8))::BIGINT < 0.1 * 4294967296
