SELECT click_id,
       rank() OVER (PARTITION BY user_id ORDER BY click_time) - 1 AS prior_clicks,
       count(*) OVER (PARTITION BY user_id) AS total_clicks,
       rank() OVER (PARTITION BY user_id, position_id ORDER BY click_time) - 1 AS prior_position_clicks,
       count(*) OVER (PARTITION BY user_id, position_id) AS total_position_clicks,
       if(app_id IS NULL, NULL, rank() OVER (app ORDER BY click_time) - 1) AS prior_app_clicks,
       if(app_id IS NULL, NULL, count(*) OVER app) AS total_app_clicks,
       if(app_id IS NULL, NULL, if(min(click_time) FILTER (label = 1) OVER app < click_time, 1, 0)) AS converted_before
FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id)
WINDOW app AS (PARTITION BY user_id, app_id)
