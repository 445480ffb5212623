WITH RECURSIVE
frauds AS (SELECT * FROM once WHERE is_fraud = 1 AND card_id IS NOT NULL AND merchant_id IS NOT NULL),
links AS (
    SELECT a.card_id AS one, b.card_id AS other
    FROM frauds AS a JOIN frauds AS b USING (merchant_id)
    GROUP BY ALL
    HAVING count(DISTINCT merchant_id) >= 2
),
reach (card_id, reached) AS (
    SELECT card_id, card_id FROM frauds
    UNION
    SELECT card_id, other FROM reach JOIN links ON one = reached
)
SELECT
    card_id,
    ring_id,
    count(*) OVER (PARTITION BY ring_id) AS ring_cards,
    sum(sum(amt)) OVER (PARTITION BY ring_id) AS ring_loss
FROM frauds JOIN (SELECT card_id, min(reached) AS ring_id FROM reach GROUP BY card_id) USING (card_id)
GROUP BY card_id, ring_id
