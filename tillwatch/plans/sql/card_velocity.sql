SELECT
    txn_id,
    card_id,
    is_fraud,
    count(*) OVER last_hour AS count_1h,
    count(*) OVER last_day AS count_24h,
    coalesce(sum(amt) OVER last_day, 0) AS amount_24h,
    date_diff('second', max(ts) OVER ever, ts) AS seconds_since_previous
FROM card_events
WINDOW
    last_hour AS (
        PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ),
    last_day AS (
        PARTITION BY card_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ),
    ever AS (PARTITION BY card_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
