SELECT
    dimension,
    spelling,
    first(spelling) OVER (PARTITION BY dimension, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
        AS usual_spelling,
    count(*) AS transactions,
    sum(fraud)::BIGINT AS frauds
FROM (SELECT unnest(['category', 'state']) AS dimension, unnest([category, state]) AS spelling, fraud FROM clean)
GROUP BY dimension, spelling
QUALIFY spelling != usual_spelling
