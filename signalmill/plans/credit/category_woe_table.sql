WITH levels AS (
    SELECT feature, level, count(*) AS loans, sum(target)::BIGINT AS bads
    FROM (SELECT target, coalesce(upper(trim(
                     COLUMNS('^(city|education|marriage_status|job_category|is_verified|weblog_2)$')::TEXT, ' ')),
                         'missing')
          FROM loans WHERE target IN (0, 1))
    UNPIVOT (level FOR feature IN (COLUMNS(* EXCLUDE target)))
    GROUP BY ALL
), joined AS (
    SELECT *, if(bads > 0, level, first(level) OVER (PARTITION BY feature ORDER BY bads = 0, bads / loans, level))
               AS bin
    FROM levels
), bins AS (
    SELECT feature, bin, sum(loans - bads) AS g, sum(bads) AS b,
           sum(g) OVER (PARTITION BY feature) AS all_g, sum(b) OVER (PARTITION BY feature) AS all_b
    FROM joined
    GROUP BY feature, bin
), weights AS (
    SELECT feature, bin, ln((greatest(g, 0.5) / all_g) / (greatest(b, 0.5) / all_b)) AS woe,
           sum((g / all_g - b / all_b) * woe) OVER (PARTITION BY feature) AS iv,
           bool_or(10 * (g + b) > 9 * (all_g + all_b)) OVER (PARTITION BY feature) AS dominated
    FROM bins
    WHERE all_g > 0 AND all_b > 0
)
SELECT feature, level, loans, bads, bin, woe, iv, dominated FROM joined JOIN weights USING (feature, bin)
