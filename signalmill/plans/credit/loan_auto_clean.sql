WITH repaired AS (
    SELECT loan_id, target IN (0, 1) AS training,
           nullif(nullif(nullif(lower(trim(COLUMNS(['city', 'education', 'marriage_status']), ' ')), ''), '@'), '‰'),
           if(weblog_1 >= 0, weblog_1::DOUBLE, NULL) AS weblog_1,
           if(third_party_1 >= 0 AND isfinite(third_party_1), third_party_1, NULL) AS third_party_1,
           if(third_party_5 >= 0 AND isfinite(third_party_5), third_party_5, NULL) AS third_party_5
    FROM loans
), levels AS (
    SELECT field, level, row_number() OVER (PARTITION BY field ORDER BY level) AS code,
           row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, level) = 1 AS commonest
    FROM repaired UNPIVOT (level FOR field IN (city, education, marriage_status))
    WHERE training
    GROUP BY field, level
)
SELECT loan_id,
       if(city IS NULL, (SELECT code FROM levels WHERE field = 'city' AND commonest),
          coalesce((SELECT code FROM levels WHERE field = 'city' AND level = city), 0)) AS city_code,
       if(marriage_status IS NULL, (SELECT code FROM levels WHERE field = 'marriage_status' AND commonest),
          coalesce((SELECT code FROM levels WHERE field = 'marriage_status' AND level = marriage_status), 0))
              AS marriage_code,
       CASE coalesce(education, (SELECT level FROM levels WHERE field = 'education' AND commonest))
           WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS education_rank,
       coalesce(r.weblog_1, (SELECT median(weblog_1) FROM repaired WHERE training)) AS weblog_1,
       coalesce(r.third_party_1, (SELECT median(third_party_1) FROM repaired WHERE training)) AS third_party_1,
       coalesce(r.third_party_5, (SELECT median(third_party_5) FROM repaired WHERE training)) AS third_party_5,
       (r.third_party_5 IS NULL)::INT AS was_missing,
       (6 - list_count([city, education, marriage_status]) - list_count([r.weblog_1, r.third_party_1,
           r.third_party_5]))::INT
           AS missing_fields
FROM repaired r
