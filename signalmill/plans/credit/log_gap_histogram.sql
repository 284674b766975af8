WITH gaps AS (
    SELECT kind, listing_date - try_cast(replace(event_date, '/', '-') AS DATE) AS gap
    FROM loan_logs JOIN loans USING (loan_id)
    WHERE regexp_full_match(event_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
), binned AS (
    SELECT *, min(gap) OVER (PARTITION BY kind) AS a, max(gap) OVER (PARTITION BY kind) AS b,
           if(gap = b, 9, 10 * (gap - a) // nullif(b - a, 0)) AS own
    FROM gaps
    WHERE gap IS NOT NULL
)
SELECT kind, bin, a + bin * (b - a) / 10 AS lower_edge, a + (bin + 1) * (b - a) / 10 AS upper_edge,
       count(*) FILTER (own = bin) AS events, avg((own <= bin)::INT) AS cumulative_share,
       count(*) FILTER (gap <= 180) AS within_180
FROM (SELECT *, unnest(range(10))::INT AS bin FROM binned)
GROUP BY kind, bin, a, b
