-- The views that the other statements build on.
WITH RECURSIVE
feed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(trans_date_trans_time, '.{6}0000.*|0000.*') THEN NULL
            WHEN regexp_full_match(trans_date_trans_time, '\d\d/\d\d/\d{4} \d\d:\d\d')
                THEN try_strptime(trans_date_trans_time, '%d/%m/%Y %H:%M')
            WHEN regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')
        END AS ts
    FROM card_transactions
),
clean AS (
    SELECT
        *,
        hour(ts)::INT AS hour,
        ts::DATE AS txn_date,
        date_trunc('month', ts)::DATE AS txn_month,
        1 + (amt >= 10)::INT + (amt >= 50)::INT + (amt >= 100)::INT + (amt >= 500)::INT AS band,
        ['Under $10', '$10-$50', '$50-$100', '$100-$500', 'Over $500'][band] AS amount_range,
        round(amt * 100)::BIGINT AS cents,
        (is_fraud = 1)::INT AS fraud
    FROM feed
    WHERE category IS NOT NULL AND state IS NOT NULL AND is_fraud IS NOT NULL AND amt > 0 AND amt < 10000
),
timed AS (SELECT * FROM clean WHERE ts IS NOT NULL),
once AS (SELECT DISTINCT ON (txn_id) * FROM clean),
timed_once AS (SELECT * FROM once WHERE ts IS NOT NULL),
card_events AS (SELECT * FROM timed_once WHERE card_id IS NOT NULL),
rates AS (
    SELECT
        dimension,
        subject,
        count(*) AS total_transactions,
        sum(is_fraud)::BIGINT AS fraud_transactions,
        sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
        avg(amt) AS avg_amount,
        CASE WHEN fraud_rate_percent > 1.0 THEN 'HIGH' WHEN fraud_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END
            AS risk_level,
        (row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate_percent DESC, subject))::INT AS rank
    FROM (
        SELECT 'category' AS dimension, category AS subject, is_fraud, amt FROM clean
        UNION ALL SELECT 'state', state, is_fraud, amt FROM clean
        UNION ALL SELECT 'hour', hour::TEXT, is_fraud, amt FROM timed
    )
    GROUP BY dimension, subject
    HAVING count(*) >= CASE dimension WHEN 'category' THEN 10 WHEN 'state' THEN 20 ELSE 0 END
),
map_cells AS (
    SELECT
        floor(2 * lat)::INT AS cell_y,
        floor(2 * long)::INT AS cell_x,
        count(*) AS total_transactions,
        sum(is_fraud)::BIGINT AS fraud_transactions,
        sum(is_fraud) / count(*) * 100 AS fraud_rate_percent
    FROM clean
    WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
    GROUP BY ALL
),
standing_verdicts AS (
    SELECT * FROM label_updates
    WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, update_id DESC) = 1
),
export_fields AS (
    SELECT
        file_id,
        line_no,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,"])*)', 1)
        ] AS fields
    FROM export_lines
    WHERE line_text != ''
),
export_headers AS (
    SELECT
        file_id,
        [lower(field) FOR field IN fields] AS names,
        ['trans_date_trans_time', 'category', 'amt', 'first', 'last', 'gender', 'city', 'state', 'lat', 'long',
         'city_pop', 'job', 'is_fraud'] AS required
    FROM export_fields
    WHERE line_no = 1
),
export_values AS (
    SELECT file_id, [nullif(fields[list_position(names, name)], '') FOR name IN required] AS texts
    FROM export_fields JOIN export_headers USING (file_id)
    WHERE line_no != 1 AND list_sort([name FOR name IN names IF name IN required]) = list_sort(required)
),
export_rows AS (
    SELECT
        file_id,
        texts[1] AS transaction_time,
        texts[2] AS merchant_category,
        numbers[3] AS amount,
        texts[4] AS first_name,
        texts[5] AS last_name,
        texts[6] AS gender,
        texts[7] AS city,
        texts[8] AS state,
        numbers[9] AS latitude,
        numbers[10] AS longitude,
        try_cast(trunc(numbers[11]) AS INT) AS city_population,
        texts[12] AS job,
        try_cast(trunc(numbers[13]) AS INT) AS is_fraud
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN try_cast(t AS DOUBLE) END
            FOR t IN texts
        ] AS numbers
        FROM export_values
    )
    WHERE merchant_category IS NOT NULL AND state IS NOT NULL AND is_fraud IS NOT NULL AND amount > 0 AND amount < 10000
)
