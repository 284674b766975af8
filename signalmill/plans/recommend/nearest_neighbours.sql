WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, neighbour_id))::INT AS rank,
       neighbour_id, cosine
FROM pairs
QUALIFY rank <= 20
