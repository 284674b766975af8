WITH held AS (
    SELECT user_id, app_id, if(app_category >= 100, app_category // 100, app_category) AS main
    FROM app_installs
    WHERE install_time IS NULL
)
SELECT user_id,
       count(*) FILTER (main = 0) AS category_0, count(*) FILTER (main = 1) AS category_1,
       count(*) FILTER (main = 2) AS category_2, count(*) FILTER (main = 3) AS category_3,
       count(*) FILTER (main = 4) AS category_4, count(*) FILTER (main = 5) AS category_5,
       count(app_id) - count(*) FILTER (main BETWEEN 0 AND 5) AS category_other, count(app_id) AS total
FROM user_profiles LEFT JOIN held USING (user_id)
GROUP BY user_id
