WITH gaps AS (
    SELECT loan_id, kind, listing_date - try_cast(replace(event_date, '/', '-') AS DATE) AS gap
    FROM loan_logs JOIN loans USING (loan_id)
    WHERE regexp_full_match(event_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
), totals AS (
    SELECT loan_id, sum(1) FILTER (kind = 'login') AS login_cnt, min(gap) FILTER (kind = 'login') AS login_gap,
           sum(1) FILTER (kind = 'update') AS update_cnt, min(gap) FILTER (kind = 'update') AS update_gap
    FROM gaps
    WHERE gap >= 0
    GROUP BY loan_id
), cells AS (
    SELECT loan_id, target, feature, if(isfinite(raw), raw, NULL) AS present
    FROM (SELECT loan_id, target, COLUMNS('_cnt|_gap|^(is|weblog|social|third_party)_')::DOUBLE
          FROM loans LEFT JOIN totals USING (loan_id))
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (* EXCLUDE (loan_id, target)))
), kept AS (
    SELECT feature
    FROM (SELECT *, count(present) OVER (PARTITION BY feature, present) AS alike FROM cells WHERE target IN (0, 1))
    GROUP BY feature
    HAVING 10 * count(present) >= count(*) AND stddev_samp(present) >= 0.1 AND 10 * max(alike) <= 9 * count(present)
)
SELECT loan_id, feature, coalesce(present, if(contains(feature, '_gap'), 3650, 0)) AS value, present IS NULL AS filled
FROM cells JOIN kept USING (feature)
