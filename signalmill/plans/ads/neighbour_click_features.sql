WITH timed AS (
    SELECT *, t // 1000000 AS day,
           (t // 1000000 * 86400 + t // 10000 % 100 * 3600 + t // 100 % 100 * 60 + t % 100) AS second,
           [t // 100, creative_id, position_id, connection_type, telecoms_operator]::TEXT AS kind
    FROM (SELECT *, click_time AS t FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id))
), spaced AS (
    SELECT *, coalesce(second - lag(second) OVER w, -1) AS prev_gap,
           coalesce(lead(second) OVER w - second, -1) AS next_gap,
           if(app_id IS NULL, -1, coalesce(second - lag(second) OVER a, -1)) AS prev_app_gap,
           if(app_id IS NULL, -1, coalesce(lead(second) OVER a - second, -1)) AS next_app_gap,
           (lag(kind) OVER w IS DISTINCT FROM kind)::INT AS opens,
           coalesce(lead(day) OVER w = day AND lead(second) OVER w - second <= 180, false) AS is_close
    FROM timed
    WINDOW w AS (PARTITION BY user_id ORDER BY t, click_id), a AS (PARTITION BY user_id, app_id ORDER BY t, click_id)
), runs AS (
    SELECT *, sum(opens) OVER w AS run, (is_close AND lead(is_close, 1, false) OVER w)::INT AS burst_two
    FROM spaced
    WINDOW w AS (PARTITION BY user_id ORDER BY t, click_id)
)
SELECT click_id, prev_gap, next_gap, prev_app_gap, next_app_gap,
       row_number() OVER (PARTITION BY user_id, run ORDER BY t, click_id) - 1 AS run_index,
       row_number() OVER (PARTITION BY user_id, run ORDER BY t DESC, click_id DESC) - 1 AS run_index_back,
       (is_close AND lag(burst_two, 1, 0) OVER (PARTITION BY user_id ORDER BY t, click_id) = 0)::INT AS burst_one,
       burst_two
FROM runs
