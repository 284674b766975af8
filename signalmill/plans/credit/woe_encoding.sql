WITH cells AS (
    SELECT loan_id, target, feature, if(isfinite(raw), raw, NULL) AS value
    FROM loans UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^third_party_[1-8]$')))
), cuts AS (
    SELECT feature, [sorted[(len(sorted) - 1) * p // 100 + 1] FOR p IN [5, 10, 20, 30, 50, 70, 80, 90, 95]] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE target IN (0, 1) AND value <> -1
        GROUP BY feature)
), binned AS (
    SELECT loan_id, target, feature,
           CASE WHEN value IS NULL THEN -2 WHEN value = -1 THEN -1
                ELSE coalesce(list_unique([edge FOR edge IN edges IF edge < value]), 0) END::INT AS bin
    FROM cells LEFT JOIN cuts USING (feature)
), bins AS (
    SELECT feature, bin, sum(1 - target) AS g, sum(target) AS b,
           sum(g) OVER (PARTITION BY feature) AS all_g, sum(b) OVER (PARTITION BY feature) AS all_b,
           if(bin >= 0, b / (g + b) - lag(b / (g + b)) OVER (PARTITION BY feature, bin >= 0 ORDER BY bin), NULL) AS step
    FROM binned
    WHERE target IN (0, 1)
    GROUP BY feature, bin
), features AS (
    SELECT feature, coalesce(min(step) >= 0 OR max(step) <= 0, true) AS monotone
    FROM bins
    WHERE all_g > 0 AND all_b > 0
    GROUP BY feature
)
SELECT loan_id, feature, bin, coalesce(ln((greatest(g, 0.5) / all_g) / (greatest(b, 0.5) / all_b)), 0) AS woe, monotone
FROM binned JOIN features USING (feature) LEFT JOIN bins USING (feature, bin)
