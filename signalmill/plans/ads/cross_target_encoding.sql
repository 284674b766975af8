WITH clicks AS (
    SELECT *, click_time // 1000000 AS day, if(label IN (0, 1), label, NULL) AS known,
           if(age IS NULL, NULL, len([edge FOR edge IN [0, 18, 25, 35, 45, 55, 65] IF edge < age])) AS age_band
    FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id) LEFT JOIN user_profiles USING (user_id)
), keyed AS (
    SELECT click_id, day, known, unnest([1, 2, 3]) AS number,
           unnest([app_id || '|' || connection_type, position_id || '|' || advertiser_id,
                   app_category || '|' || age_band || '|' || gender]) AS key
    FROM clicks
), overall AS (
    SELECT day, (SELECT avg(known) FROM clicks WHERE day < days.day) AS rate
    FROM (SELECT DISTINCT day FROM clicks) days
), encoded AS (
    SELECT own.click_id, own.number, (coalesce(sum(earlier.known), 0) + 20 * rate) / (count(earlier.known) + 20) AS mean
    FROM keyed own JOIN overall USING (day)
    LEFT JOIN keyed earlier ON earlier.number = own.number AND earlier.key = own.key AND earlier.day < own.day
    GROUP BY own.click_id, own.number, rate
)
SELECT click_id, max(mean) FILTER (number = 1) AS app_connection_type_mean,
       max(mean) FILTER (number = 2) AS position_advertiser_mean,
       max(mean) FILTER (number = 3) AS app_category_age_band_gender_mean
FROM encoded
GROUP BY click_id
