WITH actions AS (
    SELECT *, date_diff('microsecond', action_time, TIMESTAMP '2024-04-30') // 3600000000 AS hours,
           unnest([2, 4, 8, 12, 24, 48, 72, 168]) AS span_hours
    FROM (SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL AND action_time < TIMESTAMP '2024-04-30')
)
SELECT user_id, span_hours, count(*) FILTER (action_type = 1) AS type_1, count(*) FILTER (action_type = 2) AS type_2,
       count(*) FILTER (action_type = 3) AS type_3, count(*) FILTER (action_type = 4) AS type_4,
       count(*) FILTER (action_type = 5) AS type_5, count(*) FILTER (action_type = 6) AS type_6,
       count(DISTINCT hours)::INT AS active_hours
FROM actions
WHERE hours < span_hours
GROUP BY user_id, span_hours
