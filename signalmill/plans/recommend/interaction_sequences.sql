WITH numbered AS (
    SELECT user_id, product_id,
           row_number() OVER (PARTITION BY user_id ORDER BY action_time DESC, action_id DESC) - 1 AS back
    FROM (SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT user_id, (back // 200)::INT AS piece, count(*)::INT AS length,
       list_reverse(list_resize(list(product_id ORDER BY back), 200, 0)) AS products
FROM numbered
GROUP BY user_id, piece
HAVING count(*) >= 20
