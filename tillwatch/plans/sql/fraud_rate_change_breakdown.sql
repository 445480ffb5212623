WITH monthly AS (
    SELECT
        txn_month,
        category AS merchant_category,
        sum(is_fraud) / count(*) * 100 AS rate,
        count(*) / sum(count(*)) OVER (PARTITION BY txn_month) AS share
    FROM timed
    GROUP BY txn_month, category
),
earlier AS (SELECT * REPLACE ((txn_month + INTERVAL 1 MONTH)::DATE AS txn_month) FROM monthly)
SELECT
    txn_month,
    merchant_category,
    earlier.rate AS previous_rate_percent,
    monthly.rate AS fraud_rate_percent,
    coalesce((monthly.rate - earlier.rate) * (monthly.share + earlier.share) / 2, 0) AS rate_effect,
    coalesce(monthly.rate * monthly.share, 0) - coalesce(earlier.rate * earlier.share, 0) - rate_effect AS mix_effect
FROM monthly FULL JOIN earlier USING (txn_month, merchant_category)
WHERE txn_month IN (SELECT txn_month FROM monthly INTERSECT SELECT txn_month FROM earlier)
