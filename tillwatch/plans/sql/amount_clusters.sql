WITH RECURSIVE
points AS (SELECT amt, ln(amt) AS x, count(*) AS n, sum(is_fraud) AS labels FROM clean GROUP BY amt),
centres (pass, cluster_no, centre) AS (
    SELECT 0, unnest([1, 2, 3, 4, 5]), ln(unnest([5, 30, 75, 300, 1000]))
    UNION ALL
    SELECT pass + 1, cluster_no, coalesce(sum(x * n) FILTER (nearest) / sum(n) FILTER (nearest), centre)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY amt ORDER BY abs(x - centre), cluster_no) = 1 AS nearest
        FROM centres JOIN points ON pass < 19
    )
    GROUP BY pass, cluster_no, centre
)
SELECT
    cluster_no,
    exp(sum(x * n) / sum(n)) AS centre_amount,
    min(amt) AS min_amount,
    max(amt) AS max_amount,
    sum(n)::BIGINT AS total_transactions,
    sum(labels)::BIGINT AS fraud_transactions,
    sum(labels) / sum(n) * 100 AS fraud_rate_percent
FROM (
    SELECT * FROM centres JOIN points ON pass = 19
    QUALIFY row_number() OVER (PARTITION BY amt ORDER BY abs(x - centre), cluster_no) = 1
)
GROUP BY cluster_no
