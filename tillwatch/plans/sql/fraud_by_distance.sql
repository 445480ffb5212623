WITH trips AS (
    SELECT *, CASE WHEN abs(lat) <= 90 AND abs(long) <= 180 AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180 THEN
        2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(merch_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2)
        )))
    END AS km
    FROM clean LEFT JOIN merchants USING (merchant_id)
)
SELECT
    CASE
        WHEN km < 10 THEN '0-10'
        WHEN km < 50 THEN '10-50'
        WHEN km < 100 THEN '50-100'
        WHEN km < 500 THEN '100-500'
        WHEN km >= 500 THEN '500+'
        ELSE 'unknown'
    END AS distance_band,
    count(*) AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_transactions,
    sum(is_fraud) / count(*) * 100 AS fraud_rate_percent,
    avg(amt) AS avg_amount
FROM trips
GROUP BY distance_band
