SELECT column_name, value, count(*) AS clicks, count(*) / (SELECT count(*) FROM ad_clicks) AS share
FROM (SELECT unnest(['user_id', 'creative_id', 'position_id']) AS column_name,
             unnest([user_id, creative_id, position_id]) AS value
      FROM ad_clicks)
GROUP BY column_name, value
HAVING share >= 0.01
