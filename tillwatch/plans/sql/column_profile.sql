WITH names AS (
    SELECT ['trans_date_trans_time', 'category', 'amt', 'first', 'last', 'gender', 'city', 'state', 'lat', 'long',
            'city_pop', 'job', 'is_fraud'] AS names
),
cells AS (
    SELECT
        unnest((SELECT names FROM names)) AS column_name,
        unnest([
            trans_date_trans_time, category, if(amt = 0, '0', amt::TEXT), "first", "last", gender, city, state,
            if(lat = 0, '0', lat::TEXT), if(long = 0, '0', long::TEXT), city_pop::TEXT, job, is_fraud::TEXT
        ]) AS value
    FROM card_transactions
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM (SELECT unnest(names) AS column_name FROM names)
LEFT JOIN (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL) USING (column_name)
GROUP BY column_name
