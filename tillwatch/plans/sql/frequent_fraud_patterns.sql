SELECT * EXCLUDE (unset) FROM (
    SELECT
        category AS merchant_category, state, gender, job, hour, amount_range,
        count(*) AS transactions,
        sum(fraud)::BIGINT AS frauds,
        sum(fraud) / count(*) * 100 AS fraud_rate_percent,
        bit_count(grouping(category, state, gender, job, hour, amount_range)) AS unset
    FROM once
    GROUP BY CUBE (category, state, gender, job, hour, amount_range)
    HAVING sum(fraud) >= 3
)
WHERE unset < 6
    AND unset = 6 - list_count([merchant_category, state, gender, job, hour::TEXT, amount_range])
    AND frauds * 100 >= (SELECT sum(fraud) FROM once)
