WITH hours AS (
    SELECT is_fraud, hour(CASE
        WHEN regexp_full_match(transaction_time, '.{6}0000.*|0000.*') THEN NULL
        WHEN regexp_full_match(transaction_time, '\d\d/\d\d/\d{4} \d\d:\d\d')
            THEN try_strptime(transaction_time, '%d/%m/%Y %H:%M')
        WHEN regexp_full_match(transaction_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(transaction_time, '%Y-%m-%d %H:%M:%S')
    END) AS hour
    FROM export_rows
),
ranked AS (
    SELECT
        section,
        subject,
        (row_number() OVER (PARTITION BY section ORDER BY sum(is_fraud) / count(*) * 100 DESC, subject))::INT AS rank,
        count(*) AS transactions,
        sum(is_fraud) / count(*) * 100 AS value
    FROM (
        SELECT 'category' AS section, merchant_category AS subject, is_fraud FROM export_rows
        UNION ALL SELECT 'state', state, is_fraud FROM export_rows
    )
    GROUP BY section, subject
    HAVING count(*) >= if(section = 'state', 20, 10)
)
SELECT * FROM ranked WHERE rank <= 10
UNION ALL
SELECT 'hour', hour::TEXT, NULL, count(*), sum(is_fraud) / count(*) * 100
FROM hours WHERE hour IS NOT NULL GROUP BY hour HAVING count(*) >= 10
UNION ALL
SELECT 'amount', is_fraud::TEXT, NULL, count(*), avg(amount) FROM export_rows GROUP BY is_fraud
UNION ALL
SELECT 'overview', 'all', NULL, count(*), coalesce(avg((is_fraud = 1)::INT) * 100, 0) FROM export_rows
