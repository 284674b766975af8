WITH figures AS (
    SELECT loan_id, if(isfinite(third_party_1), third_party_1, NULL) AS a,
           if(isfinite(third_party_3), third_party_3, NULL) AS b,
           loan_id - min(loan_id) OVER () AS ids, listing_date - min(listing_date) OVER () AS days
    FROM loans
)
SELECT loan_id, ln(if(a > -1, 1 + a, NULL)) AS a_log, sqrt(if(a >= 0, a, NULL)) AS a_root,
       ln(if(b > -1, 1 + b, NULL)) AS b_log, sqrt(if(b >= 0, b, NULL)) AS b_root,
       a / nullif(b + 1, 0) AS ratio, a * b AS product, ids / nullif(days, 0) AS id_slope
FROM figures
