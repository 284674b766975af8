WITH counts AS (
    SELECT review_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(review_text) FROM reviews) AS documents
    FROM (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{Nd}]{2,}')) AS term FROM reviews)
    GROUP BY review_id, term
)
SELECT review_id, term, tf, df, score / sqrt(sum(score * score) OVER (PARTITION BY review_id)) AS weight
FROM (SELECT *, tf * log2(documents / df) AS score FROM counts WHERE df >= 50 AND df * 5 <= documents)
