WITH actions AS (
    SELECT action_id, user_id, action_type, action_time AS t, if(isfinite(duration), duration, NULL) AS timed,
           count(*) AS copies
    FROM user_actions
    GROUP BY ALL
)
SELECT action_id, copies, year(t)::INT AS year, quarter(t)::INT AS quarter, month(t)::INT AS month, day(t)::INT AS day,
       dayofyear(t)::INT AS day_of_year, (isodow(t) - 1)::INT AS weekday, isodow(t) > 5 AS weekend,
       hour(t)::INT AS hour,
       (hour(t) // 6)::INT AS day_part, (t::DATE - DATE '2024-01-01')::INT AS days_from_start,
       CASE WHEN action_type <> 1 THEN NULL WHEN user_id IS NULL THEN timed
            ELSE coalesce(last(timed IGNORE NULLS) OVER backward, last(timed IGNORE NULLS) OVER forward) END
                AS filled_duration
FROM actions
WINDOW forward AS (PARTITION BY user_id, action_type ORDER BY t, action_id),
       backward AS (PARTITION BY user_id, action_type ORDER BY t DESC, action_id DESC)
