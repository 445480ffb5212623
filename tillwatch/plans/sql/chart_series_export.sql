SELECT
    dimension AS chart,
    rank AS position,
    subject,
    fraud_rate_percent AS value,
    if(dimension = 'category', risk_level, NULL) AS risk_level,
    printf('%.2f%%', fraud_rate_percent) AS label
FROM rates
WHERE dimension != 'hour' AND rank <= 10
UNION ALL
SELECT
    dimension, (row_number() OVER (ORDER BY subject::INT))::INT, subject, fraud_rate_percent, NULL,
    if(subject IN ('22', '23'), printf('%.2f%%', fraud_rate_percent), NULL)
FROM rates
WHERE dimension = 'hour'
UNION ALL
SELECT 'amount', bar, name, avg(amt), NULL, printf('$%.2f', avg(amt))
FROM (VALUES (1, 1, 'Fraudulent'), (2, 0, 'Legitimate')) AS bars (bar, is_fraud, name)
LEFT JOIN clean USING (is_fraud)
GROUP BY bar, name
