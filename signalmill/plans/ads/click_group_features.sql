SELECT click_id,
       (count(DISTINCT click_time // 10000 % 100) OVER (PARTITION BY user_id))::INT AS user_hours,
       count(DISTINCT creative_id) OVER (PARTITION BY user_id) AS user_creatives,
       count(DISTINCT user_id) OVER (PARTITION BY position_id) AS position_users,
       if(app_id IS NULL, NULL, count(DISTINCT user_id) OVER (PARTITION BY app_id)) AS app_users,
       avg(click_time // 10000 % 100) OVER (PARTITION BY user_id) AS user_mean_hour,
       if(app_id IS NULL, NULL, avg(nullif(age, 0)) OVER (PARTITION BY app_id)) AS app_mean_age,
       nullif(age, 0) - app_mean_age AS age_diff
FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id) LEFT JOIN user_profiles USING (user_id)
