SELECT *, area_transactions >= 20 AND area_rate_percent > 1.0 AS is_hotspot
FROM (
    SELECT
        cell.*,
        sum(near.total_transactions)::BIGINT AS area_transactions,
        sum(near.fraud_transactions) / sum(near.total_transactions) * 100 AS area_rate_percent
    FROM map_cells AS cell
    JOIN map_cells AS near ON abs(near.cell_y - cell.cell_y) <= 1 AND abs(near.cell_x - cell.cell_x) <= 1
    GROUP BY ALL
)
