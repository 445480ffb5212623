SELECT card_id, window_start, count(*) AS transactions, sum(amt) AS total_amount
FROM (
    SELECT card_id, amt, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM card_events
)
GROUP BY ALL
HAVING count(*) >= 5
