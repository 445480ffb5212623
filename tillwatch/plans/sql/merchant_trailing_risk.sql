SELECT
    txn_id,
    merchant_id,
    n AS prior_transactions,
    f AS prior_frauds,
    coalesce(f / nullif(n, 0) * 100, 0) AS prior_rate_percent,
    CASE WHEN n < 10 THEN NULL WHEN f / n * 100 > 1.0 THEN 'HIGH' WHEN f / n * 100 > 0.4 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level
FROM (
    SELECT *, count(*) OVER earlier AS n, coalesce(sum(fraud) OVER earlier, 0)::BIGINT AS f
    FROM timed_once
    WHERE merchant_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY merchant_id ORDER BY ts RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
