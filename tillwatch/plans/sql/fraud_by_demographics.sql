SELECT
    gender,
    CASE WHEN dob <= txn_date THEN
        ((year(ts) - year(dob) - (strftime(ts, '%m%d') < strftime(dob, '%m%d'))::INT) // 10 * 10)::INT
    END AS age_decade,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
    count(DISTINCT card_id) AS cards,
    count(DISTINCT card_id) FILTER (is_fraud = 1) AS fraud_cards
FROM clean
GROUP BY gender, age_decade
HAVING count(*) >= 10
