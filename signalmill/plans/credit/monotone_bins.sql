WITH cells AS (
    SELECT feature, target,
           coalesce(if(isfinite(raw), raw, NULL), median(raw) FILTER (isfinite(raw)) OVER (PARTITION BY feature))
               AS value
    FROM loans UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^third_party_[1-8]$')))
    WHERE target IN (0, 1)
), grids AS (
    SELECT feature, n, [sorted[(len(sorted) - 1) * i // n + 1] FOR i IN range(1, n)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted, unnest(range(1, 21)) AS n
          FROM cells WHERE value IS NOT NULL GROUP BY feature)
), bins AS (
    SELECT feature, n, min(value) AS min_value, max(value) AS max_value, count(*) AS loans, sum(target)::BIGINT AS bads,
           bads / count(*) AS bad_rate
    FROM cells JOIN grids USING (feature)
    GROUP BY feature, n, len([edge FOR edge IN edges IF edge < value])
), steps AS (
    SELECT *, row_number() OVER w - 1 AS bin, bad_rate - lag(bad_rate) OVER w AS step
    FROM bins
    WINDOW w AS (PARTITION BY feature, n ORDER BY min_value)
), monotone AS (
    SELECT feature, n FROM steps GROUP BY ALL HAVING n = 1 OR min(step) > 0 OR max(step) < 0
)
SELECT feature, bin::INT AS bin, n::INT AS quantiles, min_value, max_value, loans, bads, bad_rate
FROM steps JOIN (SELECT feature, max(n) AS n FROM monotone GROUP BY feature) USING (feature, n)
