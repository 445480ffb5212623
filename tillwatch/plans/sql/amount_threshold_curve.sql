SELECT
    *,
    frauds_caught / flagged * 100 AS precision_percent,
    coalesce(frauds_caught / nullif((SELECT sum(fraud) FROM clean), 0) * 100, 0) AS recall_percent
FROM (
    SELECT DISTINCT
        cents AS threshold_cents,
        count(*) OVER at_or_above AS flagged,
        (sum(fraud) OVER at_or_above)::BIGINT AS frauds_caught,
        (sum(fraud * cents) OVER at_or_above)::BIGINT AS loss_caught_cents
    FROM clean
    WINDOW at_or_above AS (ORDER BY cents DESC)
)
