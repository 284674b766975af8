WITH aged AS (
    SELECT *, snapshot_date - action_time::DATE AS ago
    FROM (SELECT *, DATE '2024-01-30' + unnest(range(0, 61, 5))::INT AS snapshot_date
          FROM (SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL))
)
SELECT snapshot_date, user_id, (count(DISTINCT ago) FILTER (ago >= 0))::INT AS active_days,
       count(*) FILTER (ago >= 0 AND action_type = 1) AS browses,
       coalesce(sum(duration) FILTER (ago >= 0 AND action_type = 1 AND isfinite(duration)), 0) AS browse_seconds,
       count(*) FILTER (ago >= 0 AND action_type = 4) AS purchases,
       coalesce(sum(amount) FILTER (ago >= 0 AND action_type = 4 AND isfinite(amount)), 0) AS spent,
       count(*) FILTER (ago = 0 AND action_type = 1) AS browses_1,
       count(*) FILTER (ago BETWEEN 0 AND 2 AND action_type = 1) AS browses_3,
       count(*) FILTER (ago BETWEEN 0 AND 6 AND action_type = 1) AS browses_7,
       count(*) FILTER (ago BETWEEN 0 AND 14 AND action_type = 1) AS browses_15,
       count(*) FILTER (ago BETWEEN 0 AND 6 AND action_type = 4) AS purchases_7,
       age, max((ago < 0 AND action_type = 4)::INT) AS label
FROM aged LEFT JOIN user_profiles USING (user_id)
WHERE ago BETWEEN -30 AND 29
GROUP BY snapshot_date, user_id, age
HAVING max(ago) >= 0
