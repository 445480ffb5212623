WITH history AS (SELECT * FROM timed WHERE ts < DATE '2024-04-01'),
tested AS (
    SELECT
        fraud,
        category IN (
            SELECT category FROM history GROUP BY category HAVING count(*) >= 10 AND sum(fraud) * 100 > count(*)
        ) AS high_category,
        state IN (
            SELECT state FROM history GROUP BY state HAVING count(*) >= 20
            ORDER BY sum(fraud) / count(*) DESC, state LIMIT 10
        ) AS top_state,
        hour IN (22, 23) AS late_hour,
        amt >= 500 AS large_amount
    FROM timed
    WHERE ts >= DATE '2024-04-01'
),
met AS (
    UNPIVOT (
        SELECT *, high_category::INT + top_state::INT + late_hour::INT + large_amount::INT >= 2 AS two_or_more
        FROM tested
    ) ON COLUMNS(* EXCLUDE (fraud)) INTO NAME rule VALUE is_met
)
SELECT
    rule,
    count(*) FILTER (is_met) AS flagged,
    count(*) FILTER (is_met AND fraud = 1) AS frauds_caught,
    coalesce(frauds_caught / nullif(flagged, 0) * 100, 0) AS precision_percent,
    coalesce(frauds_caught / nullif(sum(fraud), 0) * 100, 0) AS recall_percent
FROM (SELECT unnest(['high_category', 'top_state', 'late_hour', 'large_amount', 'two_or_more']) AS rule)
LEFT JOIN met USING (rule)
GROUP BY rule
