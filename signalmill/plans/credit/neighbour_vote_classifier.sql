WITH points AS (
    SELECT loan_id, target, third_party_1 AS x, third_party_3 AS y, third_party_4 AS z
    FROM loans
    WHERE x >= 0 AND y >= 0 AND z >= 0 AND isfinite(x) AND isfinite(y) AND isfinite(z)
), nearest AS (
    SELECT q.loan_id, t.loan_id AS other, t.target,
           sqrt((q.x - t.x) ** 2 + (q.y - t.y) ** 2 + (q.z - t.z) ** 2) AS distance,
           row_number() OVER (PARTITION BY q.loan_id ORDER BY distance, t.loan_id) AS place
    FROM points q JOIN points t ON q.target IS NULL AND t.target IN (0, 1)
    QUALIFY place <= 5
)
SELECT loan_id, sum(target)::INT AS bad_votes, (avg(target) > 0.5)::INT AS predicted,
       arg_min(other, place) AS nearest_id, max(distance) AS radius
FROM nearest
GROUP BY loan_id
