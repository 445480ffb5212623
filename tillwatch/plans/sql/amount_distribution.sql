SELECT
    is_fraud,
    band AS band_index,
    amount_range,
    count(*) AS transaction_count,
    count(*) / sum(count(*)) OVER label * 100 AS share_percent,
    sum(count(*)) OVER (label ORDER BY band) / sum(count(*)) OVER label * 100 AS cumulative_percent
FROM clean
GROUP BY is_fraud, band, amount_range
WINDOW label AS (PARTITION BY is_fraud)
