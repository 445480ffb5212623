WITH RECURSIVE
hot AS (SELECT * FROM map_cells WHERE total_transactions >= 20 AND fraud_rate_percent > 1.0),
reach (cell_y, cell_x, to_y, to_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM hot
    UNION
    SELECT reach.cell_y, reach.cell_x, hot.cell_y, hot.cell_x
    FROM reach JOIN hot ON abs(hot.cell_y - to_y) <= 1 AND abs(hot.cell_x - to_x) <= 1
)
SELECT
    anchor[1] AS anchor_y,
    anchor[2] AS anchor_x,
    count(*) AS cells,
    sum(hot.total_transactions)::BIGINT AS total_transactions,
    sum(hot.fraud_transactions)::BIGINT AS fraud_transactions,
    sum(hot.fraud_transactions) / sum(hot.total_transactions) * 100 AS fraud_rate_percent
FROM hot JOIN (SELECT cell_y, cell_x, min([to_y, to_x]) AS anchor FROM reach GROUP BY ALL) USING (cell_y, cell_x)
GROUP BY anchor
