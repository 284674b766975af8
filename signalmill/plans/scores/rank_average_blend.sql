WITH scores AS (
    SELECT DISTINCT instance_id, model_name, prob FROM model_scores WHERE prob BETWEEN 0 AND 1
), complete AS (
    FROM scores QUALIFY count(*) OVER (PARTITION BY instance_id) = (SELECT count(DISTINCT model_name) FROM scores)
), ranks AS (
    SELECT instance_id, row_number() OVER (PARTITION BY model_name ORDER BY prob, instance_id) - 1 AS place
    FROM complete
)
SELECT instance_id, avg(place) AS mean_rank,
       (row_number() OVER (ORDER BY sum(place), instance_id) - 1) / greatest(count(*) OVER () - 1, 1) AS prob
FROM ranks
GROUP BY instance_id
