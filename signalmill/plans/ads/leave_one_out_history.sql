WITH pairs AS (
    SELECT creative_id, user_id, max(label) AS label FROM ad_clicks GROUP BY ALL
)
SELECT p.creative_id, p.user_id,
       coalesce(string_agg(o.creative_id, ' ' ORDER BY o.creative_id) FILTER (o.label = 1), '') AS positive_creatives,
       coalesce(string_agg(o.creative_id, ' ' ORDER BY o.creative_id) FILTER (o.label = 0), '') AS negative_creatives,
       coalesce(avg(o.label) FILTER (o.label IN (0, 1)), -1) AS rate
FROM pairs p LEFT JOIN pairs o ON o.user_id = p.user_id AND o.creative_id <> p.creative_id
GROUP BY p.creative_id, p.user_id
