WITH known AS (
    SELECT snapshot_date, user_id, amount, action_time::DATE + period_days - snapshot_date AS ahead
    FROM (SELECT *, DATE '2024-01-30' + unnest(range(0, 91, 5))::INT AS snapshot_date
          FROM (SELECT DISTINCT * FROM user_actions) JOIN products USING (product_id))
    WHERE action_type = 4 AND user_id IS NOT NULL AND isfinite(amount) AND period_days > 0
      AND action_time::DATE <= snapshot_date
)
SELECT snapshot_date, user_id, count(*) FILTER (ahead > 0) AS due_purchases,
       sum(if(ahead > 0, amount, 0)) AS due_amount, sum(if(ahead = 0, amount, 0)) AS matured_1,
       sum(if(ahead BETWEEN -2 AND 0, amount, 0)) AS matured_3,
       sum(if(ahead BETWEEN -6 AND 0, amount, 0)) AS matured_7,
       sum(if(ahead BETWEEN -14 AND 0, amount, 0)) AS matured_15, sum(if(ahead <= 0, amount, 0)) AS matured_30
FROM known
WHERE ahead BETWEEN -29 AND 30
GROUP BY snapshot_date, user_id
