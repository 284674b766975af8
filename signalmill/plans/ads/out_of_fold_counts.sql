WITH clicks AS (
    SELECT *, if(label IN (0, 1), (click_id % 5 + 5) % 5, NULL)::INT AS fold, (label = 1)::INT AS p,
           (label = 0)::INT AS n
    FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id)
), evidence AS (
    SELECT click_id, fold, advertiser_id,
           sum(p) OVER (PARTITION BY user_id) - sum(p) OVER (PARTITION BY user_id, fold) AS up,
           sum(n) OVER (PARTITION BY user_id) - sum(n) OVER (PARTITION BY user_id, fold) AS un,
           sum(p) OVER pair - sum(p) OVER pair_fold AS pp, sum(n) OVER pair - sum(n) OVER pair_fold AS pn
    FROM clicks
    WINDOW pair AS (PARTITION BY user_id, advertiser_id), pair_fold AS (PARTITION BY user_id, advertiser_id, fold)
)
SELECT click_id, fold,
       if(up + un = 0, -1, up)::BIGINT AS user_positives, if(up + un = 0, -1, un)::BIGINT AS user_negatives,
       if(up + un = 0, -1, up / (up + un)) AS user_rate,
       if(pp + pn = 0 OR advertiser_id IS NULL, -1, pp)::BIGINT AS pair_positives,
       if(pp + pn = 0 OR advertiser_id IS NULL, -1, pn)::BIGINT AS pair_negatives
FROM evidence
