WITH factors AS (SELECT ['category', 'state', 'gender', 'job', 'hour', 'amount_range'] AS names),
levels AS (
    SELECT factor, value, count(*) AS n, sum(fraud) AS f, (SELECT nullif(nullif(avg(fraud), 0), 1) FROM clean) AS p
    FROM (
        SELECT
            unnest((SELECT names FROM factors)) AS factor,
            unnest([category, state, gender, job, hour::TEXT, amount_range]) AS value,
            fraud
        FROM clean
    )
    GROUP BY factor, value
)
SELECT
    factor,
    count(n) AS levels,
    sum(pow(f - n * p, 2) / (n * p) + pow((n - f) - n * (1 - p), 2) / (n * (1 - p))) AS chi_square,
    sqrt(chi_square / sum(n)) AS cramers_v
FROM (SELECT unnest(names) AS factor FROM factors) LEFT JOIN levels USING (factor)
GROUP BY factor
