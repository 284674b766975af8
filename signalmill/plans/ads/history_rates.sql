WITH keyed AS (
    SELECT (click_time // 1000000)::INT AS day, label,
           unnest(['creative', 'user', 'position_connection', 'app_connection_position']) AS key_set,
           unnest([creative_id::TEXT, user_id::TEXT, position_id || '|' || connection_type,
                   app_id || '|' || connection_type || '|' || position_id]) AS key_value
    FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id)
)
SELECT today.key_set, today.key_value, today.day,
       count(*) FILTER (past.label IN (0, 1)) AS clicks, count(*) FILTER (past.label = 1) AS conversions,
       (conversions + 0.25) / (clicks + 0.5) AS rate
FROM (SELECT DISTINCT key_set, key_value, day FROM keyed WHERE key_value IS NOT NULL) today
LEFT JOIN keyed past ON past.key_set = today.key_set AND past.key_value = today.key_value AND past.day < today.day
GROUP BY today.key_set, today.key_value, today.day
