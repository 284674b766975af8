WITH actions AS (
    SELECT DISTINCT *, date_diff('microsecond', action_time, TIMESTAMP '2024-04-30') // 3600000000 AS hours
    FROM user_actions
    WHERE user_id IS NOT NULL AND action_time < TIMESTAMP '2024-04-30'
), users AS (
    SELECT user_id, count(*) FILTER (action_type = 1) AS type_1, count(*) FILTER (action_type = 2) AS type_2,
           count(*) FILTER (action_type = 3) AS type_3, count(*) FILTER (action_type = 4) AS type_4,
           count(*) FILTER (action_type = 5) AS type_5, count(*) FILTER (action_type = 6) AS type_6,
           type_4 / nullif(type_1, 0) AS browse_ratio, type_4 / nullif(type_2, 0) AS cart_ratio,
           count(DISTINCT action_time::DATE)::INT AS active_days,
           (count(DISTINCT action_time::DATE) FILTER (action_type = 4))::INT AS purchase_days,
           min(hours) AS hours_since_action, min(hours) FILTER (action_type = 4) AS hours_since_purchase
    FROM actions
    GROUP BY user_id
), spread AS (
    SELECT user_id, avg(n) AS product_mean, min(n) AS product_min, max(n) AS product_max,
           var_samp(n) AS product_variance
    FROM (SELECT user_id, count(*) AS n FROM actions WHERE product_id IS NOT NULL GROUP BY user_id, product_id)
    GROUP BY user_id
)
SELECT * FROM users LEFT JOIN spread USING (user_id)
