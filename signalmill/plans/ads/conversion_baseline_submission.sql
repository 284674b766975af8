WITH training AS (
    SELECT app_id, label FROM ad_clicks JOIN ad_creatives USING (creative_id) WHERE label IN (0, 1)
), apps AS (
    SELECT app_id, avg(label) AS rate FROM training GROUP BY app_id
)
SELECT click_id, coalesce(rate, (SELECT avg(label) FROM training)) AS prob, rate IS NULL AS fallback
FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id) LEFT JOIN apps USING (app_id)
WHERE label = -1
