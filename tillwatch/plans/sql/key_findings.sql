SELECT *, (SELECT count(*) FROM clean) AS total_records
FROM (
    SELECT dimension AS finding, subject, fraud_rate_percent FROM rates WHERE dimension != 'hour' AND rank = 1
    UNION ALL (
        SELECT dimension, subject || ':00', fraud_rate_percent
        FROM rates
        WHERE dimension = 'hour' AND total_transactions >= 10 AND fraud_rate_percent > 0
        ORDER BY fraud_rate_percent DESC, subject::INT
        LIMIT 1
    )
)
