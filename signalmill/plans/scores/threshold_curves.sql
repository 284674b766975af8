WITH points AS (
    SELECT DISTINCT model_name, prob AS threshold,
           (sum(label) OVER falling)::BIGINT AS true_positives,
           (sum(1 - label) OVER falling)::BIGINT AS false_positives,
           sum(label) OVER (PARTITION BY model_name) AS positives,
           sum(1 - label) OVER (PARTITION BY model_name) AS negatives
    FROM (SELECT DISTINCT * FROM model_scores WHERE prob BETWEEN 0 AND 1 AND label IN (0, 1))
    WINDOW falling AS (PARTITION BY model_name ORDER BY prob DESC)
)
SELECT model_name, threshold, true_positives, false_positives,
       true_positives / nullif(positives, 0) AS recall, false_positives / nullif(negatives, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision,
       2 * true_positives / (true_positives + false_positives + positives) AS f1
FROM points
