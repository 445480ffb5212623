SELECT
    merchant_id,
    merchant_name,
    count(DISTINCT card_id) FILTER (ts < first_fraud AND ts >= first_fraud - INTERVAL 720 HOURS) AS exposed_cards,
    count(DISTINCT card_id) AS cards,
    exposed_cards / cards * 100 AS exposed_percent
FROM (SELECT *, min(ts) FILTER (is_fraud = 1) OVER (PARTITION BY card_id) AS first_fraud FROM card_events)
LEFT JOIN merchants USING (merchant_id)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id, merchant_name
HAVING exposed_cards >= 2
