WITH located AS (
    SELECT *, (state, city) IS DISTINCT FROM lag((state, city)) OVER (PARTITION BY card_id ORDER BY ts, txn_id) AS moved
    FROM card_events
    WHERE city IS NOT NULL AND state IN (SELECT state FROM state_regions)
),
numbered AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY card_id ORDER BY ts, txn_id))::INT AS version_no FROM located
)
SELECT
    card_id,
    version_no,
    state,
    city,
    min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY card_id ORDER BY version_no) AS valid_to,
    count(*) AS transactions,
    sum(fraud)::BIGINT AS frauds
FROM numbered
GROUP BY card_id, version_no, state, city
