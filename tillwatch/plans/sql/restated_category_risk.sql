SELECT
    category AS merchant_category,
    count(*) AS total_transactions,
    count(*) FILTER (verdict.is_fraud != clean.is_fraud) AS changed_transactions,
    sum(clean.is_fraud) / count(*) * 100 AS original_rate_percent,
    sum(coalesce(verdict.is_fraud, clean.is_fraud)) / count(*) * 100 AS restated_rate_percent,
    CASE WHEN original_rate_percent > 1.0 THEN 'HIGH' WHEN original_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END
        AS original_risk_level,
    CASE WHEN restated_rate_percent > 1.0 THEN 'HIGH' WHEN restated_rate_percent > 0.4 THEN 'MEDIUM' ELSE 'LOW' END
        AS restated_risk_level
FROM clean LEFT JOIN standing_verdicts AS verdict USING (txn_id)
GROUP BY category
HAVING count(*) >= 10
