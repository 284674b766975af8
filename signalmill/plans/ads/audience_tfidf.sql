WITH cells AS (
    SELECT advertiser_id, unnest(['age_band', 'gender', 'education', 'marriage_status', 'have_baby']) AS attribute,
           unnest([if(age IS NULL, NULL, len([edge FOR edge IN [0, 18, 25, 35, 45, 55] IF edge < age])), gender,
                   if(education = 7, 6, education), marriage_status, have_baby])::INT AS level
    FROM ad_clicks JOIN ad_creatives USING (creative_id) JOIN user_profiles USING (user_id)
), weighted AS (
    SELECT *, clicks * (ln((1 + (SELECT count(DISTINCT advertiser_id) FROM cells))
                           / (1 + count(*) OVER (PARTITION BY attribute, level))) + 1) AS raw
    FROM (SELECT advertiser_id, attribute, level, count(*) AS clicks FROM cells WHERE level IS NOT NULL GROUP BY ALL)
)
SELECT advertiser_id, attribute, level, clicks,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY advertiser_id, attribute)) AS local_weight,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY advertiser_id)) AS global_weight
FROM weighted
