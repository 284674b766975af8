WITH cells AS (
    SELECT loan_id, feature, value, abs(value - median(value) OVER (PARTITION BY feature)) AS deviation
    FROM (UNPIVOT loans ON COLUMNS('^third_party_[1-8]$') INTO NAME feature VALUE value)
    WHERE isfinite(value) AND value <> -1
), limits AS (
    SELECT feature, quantile_cont(value, [0.025, 0.25, 0.75, 0.975]) AS q,
           median(deviation) AS mad FROM cells GROUP BY feature
)
SELECT loan_id, feature, value, value < q[1] OR value > q[4] AS by_percentile,
       if(mad = 0, deviation > 0, 0.6745 * deviation / mad > 3.5) AS by_mad,
       value < q[2] - 1.5 * (q[3] - q[2]) OR value > q[3] + 1.5 * (q[3] - q[2]) AS by_iqr
FROM cells JOIN limits USING (feature)
