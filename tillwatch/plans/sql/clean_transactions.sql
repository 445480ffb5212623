SELECT
    txn_id, trans_date_trans_time AS transaction_time, category AS merchant_category, amt AS amount,
    "first" AS first_name, "last" AS last_name, gender, city, state, lat AS latitude, long AS longitude,
    city_pop AS city_population, job, is_fraud, ts AS event_time, hour
FROM clean
