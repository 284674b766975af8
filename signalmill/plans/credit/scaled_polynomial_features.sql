WITH cells AS (
    SELECT loan_id, training, name, if(isfinite(raw), raw, NULL) AS raw
    FROM (SELECT loan_id, target IN (0, 1) AS training, unnest(['a', 'b']) AS name,
                 unnest([third_party_1, third_party_3]) AS raw
          FROM loans)
), filled AS (
    SELECT *, coalesce(raw, median(raw) FILTER (training) OVER (PARTITION BY name)) AS x FROM cells
), figures AS (
    SELECT name, min(x) AS low, max(x) - min(x) AS width, avg(x) AS mean, stddev_pop(x) AS sd, median(x) AS middle,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM filled
    WHERE training AND x IS NOT NULL
    GROUP BY name
), scaled AS (
    SELECT loan_id, name, x, least(greatest((x - low) / if(width = 0, 1, width), 0), 1) AS min_max,
           (x - mean) / if(width = 0, 1, sd) AS z, (x - middle) / if(iqr = 0, 1, iqr) AS robust,
           x / coalesce(nullif(sqrt(sum(x * x) OVER (PARTITION BY loan_id)), 0), 1) AS unit
    FROM filled JOIN figures USING (name)
)
SELECT loan_id, a.min_max AS a_min_max, a.z AS a_z, a.robust AS a_robust,
       b.min_max AS b_min_max, b.z AS b_z, b.robust AS b_robust, a.unit AS a_unit, b.unit AS b_unit,
       a.z * a.z AS aa, a.z * b.z AS ab, b.z * b.z AS bb
FROM scaled a JOIN scaled b USING (loan_id)
WHERE a.name = 'a' AND b.name = 'b'
