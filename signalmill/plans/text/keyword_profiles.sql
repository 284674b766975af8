WITH counts AS (
    SELECT product_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT product_id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]{2,}')) AS term FROM products)
    GROUP BY product_id, term
), owned AS (
    SELECT 'product' AS owner, product_id AS owner_id, term, df, tf FROM counts
    UNION ALL
    SELECT 'user', user_id, term, df, sum(tf)::BIGINT
    FROM (SELECT DISTINCT * FROM user_actions WHERE action_type = 1 AND user_id IS NOT NULL)
    JOIN counts USING (product_id)
    GROUP BY user_id, term, df
)
SELECT owner, owner_id, (row_number() OVER (PARTITION BY owner, owner_id ORDER BY round(score, 6) DESC, term))::INT
           AS rank,
       term, tf, score
FROM (SELECT *, tf * log2((SELECT count(description) FROM products) / df) AS score FROM owned)
WHERE score > 0
QUALIFY rank <= 10
