WITH exports AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(transaction_time, '.{6}0000.*|0000.*') THEN NULL
            WHEN regexp_full_match(transaction_time, '\d\d/\d\d/\d{4} \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN hour(try_strptime(transaction_time, ['%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S']))
        END AS hour
    FROM export_rows
),
subjects AS (
    SELECT
        is_export,
        is_fraud,
        unnest(['category', 'state', 'hour', 'overall']) AS dimension,
        unnest([category, state, hour::TEXT, 'all']) AS subject
    FROM (
        SELECT false AS is_export, category, state, hour, is_fraud FROM clean
        UNION ALL SELECT true, merchant_category, state, hour, is_fraud FROM exports
    )
),
counted AS (
    SELECT
        dimension,
        subject,
        count(*) FILTER (is_export) AS m,
        count(*) FILTER (NOT is_export) AS n,
        if(dimension = 'state', 20, 10) AS minimum,
        if(m >= minimum, sum(is_fraud) FILTER (is_export) / m * 100, NULL) AS export_rate_percent,
        if(n >= minimum, sum(is_fraud) FILTER (NOT is_export) / n * 100, NULL) AS feed_rate_percent,
        avg(is_fraud) AS p
    FROM subjects
    WHERE subject IS NOT NULL
    GROUP BY dimension, subject
)
SELECT
    dimension,
    subject,
    m AS export_transactions,
    n AS feed_transactions,
    export_rate_percent,
    feed_rate_percent,
    if(p > 0 AND p < 1, (export_rate_percent - feed_rate_percent) / (100 * sqrt(p * (1 - p) * (1 / m + 1 / n))), NULL)
        AS z_score
FROM counted
WHERE greatest(m, n) >= minimum
