SELECT *, fraud_avg_amount / legit_avg_amount AS amount_ratio
FROM (
    SELECT
        category AS merchant_category,
        avg(amt) FILTER (is_fraud = 1) AS fraud_avg_amount,
        avg(amt) FILTER (is_fraud = 0) AS legit_avg_amount
    FROM clean
    GROUP BY category
    HAVING count(*) >= 10
    UNION ALL
    SELECT NULL, avg(amt) FILTER (is_fraud = 1), avg(amt) FILTER (is_fraud = 0) FROM clean
)
