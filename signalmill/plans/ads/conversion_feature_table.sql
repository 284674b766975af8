WITH clicks AS (
    SELECT *, click_time // 1000000 AS day, (label IN (0, 1))::INT AS n, (label = 1)::INT AS c
    FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id)
    WHERE click_time // 1000000 <= 31
), counted AS (
    SELECT click_id, label, day, user_id, app_id, creative_id,
           count(*) OVER (PARTITION BY user_id, day) AS user_day_clicks,
           count(*) OVER (PARTITION BY user_id, day, app_id) AS day_app_clicks,
           count(*) OVER (PARTITION BY user_id, click_time // 10000) AS user_hour_clicks,
           count(*) OVER (PARTITION BY user_id) AS user_clicks,
           count(*) OVER (PARTITION BY creative_id) AS creative_clicks,
           count(*) OVER (PARTITION BY position_id) AS position_clicks
    FROM clicks
), daily AS (
    SELECT kind, id, day, count(*) AS clicks, sum(n) AS n, sum(c) AS c
    FROM clicks UNPIVOT (id FOR kind IN (creative_id, app_id, user_id))
    GROUP BY kind, id, day
), rates AS (
    SELECT d.kind, d.id, d.day, (coalesce(sum(past.c), 0) + 0.25) / (coalesce(sum(past.n), 0) + 0.5) AS rate
    FROM daily d LEFT JOIN daily past ON past.kind = d.kind AND past.id = d.id AND past.day < d.day
    GROUP BY d.kind, d.id, d.day
), users AS (
    SELECT id AS user_id, avg(clicks) AS user_day_mean, max(clicks) AS user_day_max
    FROM daily
    WHERE kind = 'user_id'
    GROUP BY id
)
SELECT click_id, if(k.day = 31, 'test', 'train') AS split, label, user_day_clicks,
       if(app_id IS NULL, NULL, day_app_clicks) AS user_day_app_clicks, user_hour_clicks, user_clicks,
       creative_clicks, position_clicks, user_day_mean, user_day_max,
       c.rate AS creative_rate, a.rate AS app_rate, u.rate AS user_rate,
       (SELECT count(*) FROM app_installs i WHERE i.user_id = k.user_id AND install_time // 1000000 < k.day)
           AS prior_installs,
       (SELECT count(*) FROM app_installs i WHERE i.user_id = k.user_id AND install_time IS NULL) AS held_apps
FROM counted k
JOIN users USING (user_id)
LEFT JOIN rates c ON c.kind = 'creative_id' AND c.id = creative_id AND c.day = k.day
LEFT JOIN rates a ON a.kind = 'app_id' AND a.id = app_id AND a.day = k.day
LEFT JOIN rates u ON u.kind = 'user_id' AND u.id = user_id AND u.day = k.day
WHERE k.day BETWEEN 25 AND 29 OR k.day = 31
