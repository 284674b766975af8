WITH delays AS (
    SELECT app_id, app_category,
           (u // 1000000 * 86400 + u // 10000 % 100 * 3600 + u // 100 % 100 * 60 + u % 100)
           - (t // 1000000 * 86400 + t // 10000 % 100 * 3600 + t // 100 % 100 * 60 + t % 100) AS delay
    FROM (SELECT *, click_time AS t, conversion_time AS u FROM ad_clicks) JOIN ad_creatives USING (creative_id)
    WHERE label = 1 AND conversion_time >= click_time
)
SELECT creative_id, app_id, coalesce(n, 0) AS conversions, coalesce(of_app, of_category) AS mean_delay,
       CASE WHEN of_app IS NOT NULL THEN 'app' WHEN of_category IS NOT NULL THEN 'category' ELSE 'none' END AS source
FROM ad_creatives
LEFT JOIN (SELECT app_id, count(*) AS n, avg(delay) AS of_app FROM delays GROUP BY ALL) USING (app_id)
LEFT JOIN (SELECT app_category, avg(delay) AS of_category FROM delays GROUP BY ALL) USING (app_category)
