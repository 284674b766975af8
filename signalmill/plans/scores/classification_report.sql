WITH decided AS (
    SELECT model_name, label AS actual, (prob >= 0.5)::INT AS decision, unnest([0, 1]) AS class
    FROM (SELECT DISTINCT * FROM model_scores WHERE prob BETWEEN 0 AND 1 AND label IN (0, 1))
)
SELECT model_name, class AS label, count(*) FILTER (actual = class) AS support,
       count(*) FILTER (decision = class) AS predicted,
       count(*) FILTER (actual = class AND decision = class) AS correct,
       correct / greatest(predicted, 1) AS precision, correct / greatest(support, 1) AS recall,
       2 * correct / greatest(support + predicted, 1) AS f1, avg((actual = decision)::INT) AS accuracy
FROM decided
GROUP BY model_name, class
