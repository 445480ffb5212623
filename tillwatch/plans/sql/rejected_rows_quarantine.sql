SELECT
    txn_id,
    CASE
        WHEN amt IS NULL THEN 'missing_amount'
        WHEN category IS NULL THEN 'missing_category'
        WHEN state IS NULL THEN 'missing_state'
        WHEN is_fraud IS NULL THEN 'missing_label'
        WHEN amt <= 0 OR amt >= 10000 OR isnan(amt) THEN 'amount_out_of_range'
    END AS reason,
    category,
    state,
    is_fraud
FROM card_transactions
WHERE reason IS NOT NULL
