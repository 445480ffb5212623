SELECT
    txn_id,
    card_id,
    count(*) OVER history AS prior_transactions,
    avg(amt) OVER history AS prior_avg_amount,
    amt / avg(amt) OVER history AS amount_ratio,
    row_number() OVER (PARTITION BY card_id, category ORDER BY ts, txn_id) = 1 AS new_category,
    CASE WHEN merchant_id IS NOT NULL THEN
        row_number() OVER (PARTITION BY card_id, merchant_id ORDER BY ts, txn_id) = 1
    END AS new_merchant
FROM card_events
WINDOW history AS (PARTITION BY card_id ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
