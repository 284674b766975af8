WITH pairs AS (
    SELECT creative_id, user_id, max(label) AS label FROM ad_clicks GROUP BY ALL
), pieces AS (
    SELECT user_id, generate_subscripts(split(feature_line, '|'), 1) AS place,
           regexp_extract_all(unnest(split(feature_line, '|')), '[^ ]+') AS words
    FROM user_profiles
), user_fields AS (
    SELECT user_id, list_position(['LBS', 'interest1', 'interest2', 'kw1', 'topic1'], words[1]) + 1 AS field,
           words[2:] AS members
    FROM pieces
    WHERE field >= 2
    QUALIFY place = max(place) OVER (PARTITION BY user_id, words[1])
), tokens AS (
    SELECT *, 0 AS field, creative_id::TEXT AS token FROM pairs
    UNION SELECT pairs.*, 1, advertiser_id::TEXT FROM pairs JOIN ad_creatives USING (creative_id)
    UNION SELECT pairs.*, field, unnest(members) FROM pairs JOIN user_fields USING (user_id)
), vocabulary AS (
    SELECT field, token, row_number() OVER (ORDER BY field, token) + 1 AS slot
    FROM tokens
    WHERE label IN (0, 1)
    GROUP BY field, token
    HAVING count(*) >= 100
)
SELECT creative_id, user_id, label,
       label || ' ' || string_agg(field || ':' || slot || ':1', ' ' ORDER BY field, slot) AS line
FROM (SELECT DISTINCT creative_id, user_id, label, field, coalesce(slot, 1) AS slot
      FROM tokens LEFT JOIN vocabulary USING (field, token))
GROUP BY creative_id, user_id, label
