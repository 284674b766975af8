-- One row of nulls is added, so that every pair appears even without loans.
WITH cells AS (
    FROM (SELECT loan_id, COLUMNS('^(target|social_1|weblog_[124]|third_party_[1-8])$')::DOUBLE
          FROM (FROM loans UNION ALL BY NAME SELECT -1 AS loan_id))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE loan_id)))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, coalesce(isfinite(a.value) AND isfinite(b.value), false) AS usable,
           if(usable, a.value, NULL) AS x, if(usable, b.value, NULL) AS y
    FROM cells a JOIN cells b ON a.loan_id = b.loan_id AND a.name < b.name
), ranked AS (
    SELECT *, rank() OVER by_x + count(*) OVER by_x AS rank_x, rank() OVER by_y + count(*) OVER by_y AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY column_a, column_b, usable ORDER BY x),
           by_y AS (PARTITION BY column_a, column_b, usable ORDER BY y)
)
SELECT column_a, column_b, count(x) AS loans,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y) FILTER (usable), NULL) AS spearman
FROM ranked
GROUP BY column_a, column_b
