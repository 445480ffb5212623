WITH quartiles AS (
    SELECT
        category,
        list_sort(list(cents))[(count(*) + 3) // 4] AS q1,
        list_sort(list(cents))[(3 * count(*) + 3) // 4] AS q3
    FROM once
    GROUP BY category
    HAVING count(*) >= 10
)
SELECT txn_id, category AS merchant_category, cents AS amount_cents, q3 + 3 * (q3 - q1) AS fence_cents, is_fraud
FROM once JOIN quartiles USING (category)
WHERE cents > fence_cents
