WITH clicks AS (
    SELECT * FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id) LEFT JOIN user_profiles USING (user_id)
    WHERE label IN (0, 1)
), levels AS (
    SELECT label,
           unnest(['day', 'hour', 'position_type', 'connection_type', 'advertiser_id', 'app_category', 'gender',
                   'app_category|connection_type']) AS dimension,
           unnest([click_time // 1000000, click_time // 10000 % 100, position_type, connection_type, advertiser_id,
                   app_category, gender]::TEXT[]
                  || [coalesce(app_category::TEXT, 'missing') || '|' || coalesce(connection_type::TEXT, 'missing')])
                      AS value
    FROM clicks
)
SELECT dimension, coalesce(value, 'missing') AS level, count(*) AS clicks, sum(label)::BIGINT AS conversions,
       avg(label) AS rate, count(*) / (SELECT count(*) FROM clicks) AS share
FROM levels
GROUP BY dimension, value
