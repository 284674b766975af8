WITH counted AS (
    SELECT loan_id,
           8 - len([x FOR x IN [third_party_1, third_party_2, third_party_3, third_party_4, third_party_5,
                                third_party_6, third_party_7, third_party_8] IF isfinite(x)]) AS bureau,
           12 - list_count([city, education, marriage_status, job_category, contact])
              - list_count([is_verified, weblog_1, weblog_2, weblog_3, weblog_4, weblog_5, social_1]) AS others
    FROM loans
)
SELECT loan_id, (bureau + others)::INT AS missing_all, bureau::INT AS missing_bureau
FROM counted
WHERE bureau + others <= (SELECT quantile_cont(bureau + others, 0.975) FROM counted)
  AND bureau <= (SELECT quantile_cont(bureau, 0.975) FROM counted)
