WITH legs AS (
    SELECT
        *,
        lag(txn_id) OVER uses AS previous_txn_id,
        lag(ts) OVER uses AS left_at,
        lag(merch_lat) OVER uses AS from_lat,
        lag(merch_long) OVER uses AS from_long
    FROM card_events JOIN merchants USING (merchant_id)
    WHERE merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180
    WINDOW uses AS (PARTITION BY card_id ORDER BY ts, txn_id)
)
SELECT
    txn_id,
    card_id,
    previous_txn_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(merch_lat - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - from_long) / 2), 2)
    ))) AS distance_km,
    date_diff('second', left_at, ts) AS gap_seconds
FROM legs
WHERE distance_km > 500 AND (gap_seconds = 0 OR distance_km / (gap_seconds / 3600) > 900)
