WITH holders AS (SELECT *, (floor(year(dob) / 10) * 10)::INT AS decade FROM once WHERE card_id IS NOT NULL),
whole AS (SELECT *, count(DISTINCT card_id) OVER (PARTITION BY state, gender, decade) >= 5 AS at_0 FROM holders),
no_decade AS (SELECT *, count(DISTINCT card_id) OVER (PARTITION BY at_0, state, gender) >= 5 AS at_1 FROM whole),
no_gender AS (SELECT *, count(DISTINCT card_id) OVER (PARTITION BY at_0, at_1, state) >= 5 AS at_2 FROM no_decade),
no_state AS (SELECT *, count(DISTINCT card_id) OVER (PARTITION BY at_0, at_1, at_2) >= 5 AS at_3 FROM no_gender)
SELECT
    if(hidden_traits < 3, state, NULL) AS state,
    if(hidden_traits < 2, gender, NULL) AS gender,
    if(hidden_traits < 1, decade, NULL) AS birth_decade,
    hidden_traits,
    hour,
    category AS merchant_category,
    amt AS amount,
    is_fraud
FROM (SELECT *, list_position([at_0, at_1, at_2, at_3], true) - 1 AS hidden_traits FROM no_state)
WHERE hidden_traits IS NOT NULL
