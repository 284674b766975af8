WITH cells AS (
    SELECT target, feature, if(isfinite(raw), raw, NULL) AS value
    FROM loans UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^third_party_[1-8]$')))
    WHERE target IN (0, 1)
), cuts AS (
    SELECT feature, [sorted[(len(sorted) - 1) * k // 8 + 1] FOR k IN range(1, 8)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE value NOT IN (0, -1) GROUP BY feature)
), bins AS (
    SELECT feature, count(*) AS loans, sum(target)::BIGINT AS b, loans - b AS g,
           CASE WHEN value IS NULL THEN -2 WHEN value = 0 THEN -3 WHEN value = -1 THEN -1
                ELSE coalesce(list_unique([edge FOR edge IN edges IF edge < value]), 0) END::INT AS bin
    FROM cells LEFT JOIN cuts USING (feature)
    GROUP BY feature, bin
), totals AS (
    SELECT *, sum(g) OVER whole AS all_g, sum(b) OVER whole AS all_b,
           sum(g) OVER merged AS merged_g, sum(b) OVER merged AS merged_b
    FROM (SELECT *, CASE bin WHEN -3 THEN -1 WHEN 3 THEN 2 ELSE bin END AS merged_bin FROM bins)
    WINDOW whole AS (PARTITION BY feature), merged AS (PARTITION BY feature, merged_bin)
    QUALIFY all_g > 0 AND all_b > 0
), weights AS (
    SELECT *, g / all_g - b / all_b AS surplus,
           ln((greatest(g, 0.5) / all_g) / (greatest(b, 0.5) / all_b)) AS woe,
           ln((greatest(merged_g, 0.5) / all_g) / (greatest(merged_b, 0.5) / all_b)) AS merged_woe
    FROM totals
)
SELECT feature, bin, loans, b AS bads, woe, sum(surplus * woe) OVER whole AS iv,
       merged_bin, merged_woe, sum(surplus * merged_woe) OVER whole AS merged_iv,
       CASE merged_bin WHEN -1 THEN -1 WHEN 2 THEN 1 ELSE merged_woe END AS final_woe
FROM weights
WINDOW whole AS (PARTITION BY feature)
