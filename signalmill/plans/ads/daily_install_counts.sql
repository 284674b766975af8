WITH installs AS (
    SELECT unnest(['user', 'app', 'category']) AS entity, unnest([user_id, app_id, app_category]) AS entity_id,
           install_time // 1000000 AS install_day
    FROM app_installs
    WHERE install_time IS NOT NULL
)
SELECT entity, entity_id, day, count(*) FILTER (install_day < day) AS installs_before,
       installs_before / (day - 1) AS per_day, count(*) FILTER (install_day BETWEEN day - 7 AND day - 1) AS installs_7
FROM (SELECT *, unnest(range(17, 32))::INT AS day FROM installs WHERE entity_id IS NOT NULL)
GROUP BY entity, entity_id, day
