WITH scores AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY prob DESC, instance_id) AS place
    FROM (SELECT DISTINCT * FROM model_scores WHERE prob BETWEEN 0 AND 1 AND label IN (0, 1))
), per_creative AS (
    SELECT model_name, avg((sign(p.prob - n.prob) + 1) / 2) AS auc
    FROM scores p JOIN scores n USING (model_name, creative_id)
    WHERE p.label = 1 AND n.label = 0
    GROUP BY model_name, creative_id
), per_user AS (
    SELECT model_name, min(place) FILTER (label = 1) AS best FROM scores GROUP BY model_name, user_id
)
SELECT model_name,
       (SELECT count(*) FROM per_creative c WHERE c.model_name = u.model_name) AS creatives,
       (SELECT avg(auc) FROM per_creative c WHERE c.model_name = u.model_name) AS group_auc,
       count(best) AS users, avg((best <= 2)::INT) AS hit_rate_2, avg(1 / best) AS reciprocal_rank
FROM per_user u
GROUP BY model_name
