WITH RECURSIVE
visits AS (
    SELECT card_id, merchant_id, max(fraud) AS fraud
    FROM once
    WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY ALL
),
edges AS (
    SELECT 'card' AS node_type, card_id AS node_id, 'merchant' AS to_type, merchant_id AS to_id, fraud FROM visits
    UNION ALL
    SELECT 'merchant', merchant_id, 'card', card_id, 0 FROM visits
),
nodes AS (
    SELECT node_type, node_id, count(*) AS degree, max(fraud) / greatest(sum(max(fraud)) OVER (), 1) AS base
    FROM edges
    GROUP BY node_type, node_id
),
scores (pass, node_type, node_id, degree, score) AS (
    SELECT 0, node_type, node_id, degree, base FROM nodes
    UNION ALL
    SELECT pass + 1, to_type, to_id, nodes.degree, 0.15 * base + 0.85 * sum(score / scores.degree)
    FROM scores
    JOIN edges USING (node_type, node_id)
    JOIN nodes ON nodes.node_type = to_type AND nodes.node_id = to_id
    WHERE pass < 10
    GROUP BY pass, to_type, to_id, nodes.degree, base
)
SELECT node_type, node_id, score FROM scores WHERE pass = 10
