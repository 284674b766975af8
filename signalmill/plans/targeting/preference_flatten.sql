WITH users AS (
    SELECT user_id,
           if(json_valid(category_preference) AND regexp_matches(category_preference, '^\s*\{'), category_preference,
               NULL) AS object
    FROM user_profiles
), weights AS (
    SELECT user_id, key AS category,
           arg_max(if(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(value AS DOUBLE), 0), id) AS weight
    FROM users, json_each(object)
    GROUP BY ALL
)
SELECT user_id, category, coalesce(weight, 0) AS weight, object IS NOT NULL AS readable
FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM weights)) AS category FROM users)
LEFT JOIN weights USING (user_id, category)
