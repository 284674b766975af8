WITH counted AS (
    SELECT click_id, click_time AS t,
           count(*) FILTER (install_time < click_time) AS prior_installs,
           count(*) FILTER (install_time < click_time AND i.app_category = a.app_category) AS prior_category_installs,
           count(i.app_id) FILTER (install_time IS NULL) AS held_apps,
           count(*) FILTER (install_time IS NULL AND i.app_category = a.app_category) AS held_category_apps,
           (count(*) FILTER (install_time IS NULL AND i.app_id = a.app_id) > 0)::INT AS holds_app,
           max(install_time) FILTER (i.app_id = a.app_id AND install_time // 1000000 < click_time // 1000000) AS u
    FROM ad_clicks LEFT JOIN ad_creatives a USING (creative_id) LEFT JOIN app_installs i USING (user_id)
    GROUP BY click_id, click_time
)
SELECT * EXCLUDE (t, u),
       (t // 1000000 * 86400 + t // 10000 % 100 * 3600 + t // 100 % 100 * 60 + t % 100)
       - (u // 1000000 * 86400 + u // 10000 % 100 * 3600 + u // 100 % 100 * 60 + u % 100) AS since_install
FROM counted
