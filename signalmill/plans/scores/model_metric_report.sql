WITH scores AS (
    SELECT *, sum(label) OVER model AS p, sum(1 - label) OVER model AS n, avg(label) OVER model AS rate,
           sum(label) OVER falling AS tp, sum(1 - label) OVER falling AS fp,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM model_scores WHERE prob BETWEEN 0 AND 1 AND label IN (0, 1))
    WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY prob DESC),
           rising AS (PARTITION BY model_name ORDER BY prob)
)
SELECT model_name, count(*) AS instances, p::BIGINT AS positives,
       (sum(label * mid_rank) - p * (p + 1) / 2) / nullif(p * n, 0) AS auc, 2 * auc - 1 AS accuracy_ratio,
       max(tp / nullif(p, 0) - fp / nullif(n, 0)) AS ks,
       if(n > 0, avg(tp / (tp + fp)) FILTER (label = 1), NULL) AS average_precision,
       avg(-ln(least(greatest(if(label = 1, prob, 1 - prob), 1e-15), 1 - 1e-15))) AS log_loss,
       avg(-ln(least(greatest(if(label = 1, rate, 1 - rate), 1e-15), 1 - 1e-15))) AS baseline_log_loss,
       sqrt(avg((prob - label) ** 2)) AS rmse, avg(abs(prob - label)) AS mae,
       1 - avg((prob - label) ** 2) / nullif(var_pop(label), 0) AS r2
FROM scores
GROUP BY model_name, p, n
