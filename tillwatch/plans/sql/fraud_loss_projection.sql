WITH reported AS (
    SELECT
        category,
        txn_month,
        amt,
        greatest(date_diff('month', ts, first_report), 0) AS lag,
        greatest(date_diff('month', ts, (SELECT max(reported_at) FROM label_updates)), 0) AS age
    FROM timed_once
    JOIN (SELECT txn_id, min(reported_at) AS first_report FROM label_updates WHERE is_fraud = 1 GROUP BY txn_id)
        USING (txn_id)
),
factors AS (
    SELECT step, coalesce(sum(amt) FILTER (lag <= step + 1) / sum(amt) FILTER (lag <= step), 1) AS factor
    FROM (SELECT *, unnest(range(age)) AS step FROM reported)
    GROUP BY step
)
SELECT
    category AS merchant_category,
    txn_month,
    sum(amt) AS reported_loss,
    sum(amt) * (SELECT coalesce(product(factor), 1) FROM factors WHERE step >= age) AS projected_loss
FROM reported
GROUP BY category, txn_month, age
