WITH pieces AS (
    SELECT user_id, generate_subscripts(split(feature_line, '|'), 1) AS place,
           regexp_extract_all(unnest(split(feature_line, '|')), '[^\t-\r ]+') AS tokens
    FROM user_profiles
), last_pieces AS (
    FROM pieces
    WHERE tokens[1] IN ('appIdInstall', 'interest1', 'interest2', 'kw1', 'topic1')
    QUALIFY place = max(place) OVER (PARTITION BY user_id, tokens[1])
), counted AS (
    SELECT user_id, dense_rank() OVER (ORDER BY field, token) AS slot, field, token, count(*)::INT AS occurrences
    FROM (SELECT user_id, tokens[1] AS field, unnest(tokens[2:]) AS token FROM last_pieces)
    GROUP BY user_id, field, token
)
SELECT *, max(slot) OVER () AS width
FROM counted
