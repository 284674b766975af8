WITH timed AS (
    SELECT *, (t // 1000000 * 86400 + t // 10000 % 100 * 3600 + t // 100 % 100 * 60 + t % 100) AS second
    FROM (SELECT *, click_time AS t FROM ad_clicks)
)
SELECT click_id, count(*) OVER w AS group_size, (group_size > 2)::INT AS over_two,
       CASE WHEN group_size = 1 THEN 0 WHEN row_number() OVER w = 1 THEN 1
            WHEN row_number() OVER w = group_size THEN 3 ELSE 2 END AS place,
       if(group_size = 1, -1, second - first(second) OVER w) AS since_first,
       if(group_size = 1, -1, last(second) OVER w - second) AS until_last
FROM timed
WINDOW w AS (PARTITION BY user_id, creative_id, position_id ORDER BY click_time, click_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
