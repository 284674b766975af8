WITH cells AS (
    SELECT loan_id, (value - median(value) OVER (PARTITION BY feature)) ** 2 AS square
    FROM loans UNPIVOT (value FOR feature IN (third_party_1, third_party_3, third_party_4))
    WHERE isfinite(value) AND value <> -1
), distances AS (
    SELECT loan_id, sqrt(sum(square)) AS distance, median(distance) OVER () AS mad
    FROM cells
    GROUP BY loan_id
    HAVING count(*) = 3
)
SELECT loan_id, distance, if(mad = 0, distance > 0, 0.6745 * distance / mad > 3.5) AS is_outlier FROM distances
