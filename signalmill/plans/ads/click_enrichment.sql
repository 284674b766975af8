SELECT click_id, (click_time // 1000000)::INT AS day, (click_time // 10000 % 100)::INT AS hour,
       ad_id, campaign_id, advertiser_id, app_id,
       if(app_category >= 100, app_category // 100, app_category) AS main_category,
       if(app_category >= 100, app_category % 100, app_category * 0) AS sub_category,
       gender,
       if(age IS NULL, NULL, len([edge FOR edge IN [0, 18, 25, 35, 45, 55, 65] IF edge < age]))::INT AS age_band,
       hometown // 100 AS home_province, residence // 100 AS residence_province
FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id) LEFT JOIN user_profiles USING (user_id)
