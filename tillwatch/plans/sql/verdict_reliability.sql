SELECT
    coalesce(lower(trim(given.reported_by, ' ')), 'unknown') AS reporter,
    count(*) AS verdicts,
    count(*) FILTER (given.is_fraud = 1) AS fraud_verdicts,
    count(*) FILTER (given.is_fraud != standing.is_fraud) AS overturned,
    overturned / verdicts * 100 AS overturned_percent
FROM (SELECT DISTINCT * FROM label_updates WHERE is_fraud IS NOT NULL) AS given
JOIN standing_verdicts AS standing USING (txn_id)
GROUP BY reporter
