WITH keys (comparison, key, is_left) AS (
    SELECT 'train_test_users', [user_id], label <> -1 FROM ad_clicks WHERE label IN (-1, 0, 1)
    UNION SELECT 'train_test_pairs', [user_id, creative_id], label <> -1 FROM ad_clicks WHERE label IN (-1, 0, 1)
    UNION SELECT unnest(['click_profile_users', 'click_install_users']), [user_id], true FROM ad_clicks
    UNION SELECT 'click_profile_users', [user_id], false FROM user_profiles
    UNION SELECT 'click_install_users', [user_id], false FROM app_installs
    UNION SELECT 'click_creatives', [creative_id], true FROM ad_clicks
    UNION SELECT 'click_creatives', [creative_id], false FROM ad_creatives
), sides AS (
    SELECT comparison, bool_or(is_left) AS in_left, bool_or(NOT is_left) AS in_right FROM keys GROUP BY comparison, key
)
SELECT comparison, count(*) FILTER (NOT in_right) AS left_only, count(*) FILTER (in_left AND in_right) AS in_both,
       count(*) FILTER (NOT in_left) AS right_only
FROM (SELECT unnest(['train_test_users', 'train_test_pairs', 'click_profile_users', 'click_install_users',
                     'click_creatives']) AS comparison)
LEFT JOIN sides USING (comparison)
GROUP BY comparison
