WITH pieces AS (
    SELECT user_id, generate_subscripts(split(feature_line, '|'), 1) AS place,
           regexp_extract_all(unnest(split(feature_line, '|')), '[^\t-\r ]+') AS tokens
    FROM user_profiles
)
SELECT user_id, tokens[1] AS field, coalesce(array_to_string(tokens[2:], ' '), '') AS field_values,
       (len(tokens) - 1)::INT AS value_count
FROM pieces
WHERE len(tokens) > 0
QUALIFY place = max(place) OVER (PARTITION BY user_id, tokens[1])
