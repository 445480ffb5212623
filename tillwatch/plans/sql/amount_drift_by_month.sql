WITH months AS (
    SELECT category, txn_month, count(*) AS n FROM timed GROUP BY ALL HAVING n >= 10
),
shares AS (
    SELECT category, txn_month, n, band, (count(txn_id) + 1) / (n + 5) AS share
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS band FROM months)
    LEFT JOIN timed USING (category, txn_month, band)
    GROUP BY category, txn_month, n, band
)
SELECT
    p.category AS merchant_category,
    p.txn_month,
    p.n AS transactions,
    q.n AS previous_transactions,
    sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
FROM shares AS p
JOIN shares AS q ON q.category = p.category AND q.band = p.band AND q.txn_month + INTERVAL 1 MONTH = p.txn_month
GROUP BY ALL
