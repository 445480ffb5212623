SELECT
    *,
    row_number() OVER by_loss AS rank,
    coalesce(sum(loss_cents) OVER by_loss / nullif(sum(loss_cents) OVER (), 0) * 100, 0) AS cumulative_percent
FROM (
    SELECT merchant_id, count(*) AS frauds, sum(cents)::BIGINT AS loss_cents
    FROM once
    WHERE is_fraud = 1 AND merchant_id IS NOT NULL
    GROUP BY merchant_id
)
WINDOW by_loss AS (ORDER BY loss_cents DESC, merchant_id)
