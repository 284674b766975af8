WITH actions AS (
    SELECT *, DATE '2024-04-29' - action_time::DATE AS ago, unnest([1, 3, 7, 15, 30]) AS span_days,
           if(NOT isnan(price),
              len([e FOR e IN [1000, 10000, 50000, 100000, 300000, 500000, 1000000] IF e < price]), -1)::INT
                  AS price_band,
           if(period_days IS NOT NULL,
              len([e FOR e IN [7, 30, 60, 90, 180, 360, 450, 540, 720, 900, 1080] IF e < period_days]), -1)::INT
                  AS period_band
    FROM (SELECT DISTINCT * FROM user_actions) LEFT JOIN products USING (product_id)
    WHERE user_id IS NOT NULL AND action_type IN (1, 4)
)
SELECT user_id, price_band, period_band, span_days, count(*) FILTER (action_type = 1) AS browses,
       coalesce(sum(duration) FILTER (action_type = 1 AND isfinite(duration)), 0) AS browse_seconds,
       count(*) FILTER (action_type = 4) AS purchases,
       coalesce(sum(amount) FILTER (action_type = 4 AND isfinite(amount)), 0) AS spent,
       count(DISTINCT ago)::INT AS active_days
FROM actions
WHERE ago BETWEEN 0 AND span_days - 1
GROUP BY user_id, price_band, period_band, span_days
