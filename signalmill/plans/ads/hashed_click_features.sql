WITH fields AS (
    SELECT click_id, unnest(range(7)) AS field,
           unnest([creative_id, user_id, position_id, site_set, position_type, connection_type, telecoms_operator])
               AS value
    FROM ad_clicks
)
SELECT click_id, ('0x' || right(md5(concat(value, field)), 4))::INT % 32768 AS bucket, count(*)::INT AS weight
FROM fields
GROUP BY ALL
