WITH tidy AS (
    SELECT loan_id, target IN (0, 1) AS training,
           coalesce(lower(trim(COLUMNS(['city', 'education', 'marriage_status']), ' ')), ''),
           if(isfinite(third_party_1), third_party_1, NULL) AS x1,
           if(isfinite(third_party_3), third_party_3, NULL) AS x3
    FROM loans
), cells AS (
    SELECT loan_id, training, unnest(range(4)) AS field,
           unnest([[city], [education], [marriage_status], [education, marriage_status]]) AS level
    FROM tidy
), levels AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY level) AS code,
           row_number() OVER (ORDER BY field, level) AS slot
    FROM (SELECT DISTINCT field, level FROM cells WHERE training)
), coded AS (
    SELECT loan_id, list(coalesce(code, 0) ORDER BY field) AS codes,
           coalesce(string_agg(slot, ' ' ORDER BY field), '') AS wide
    FROM cells LEFT JOIN levels USING (field, level)
    GROUP BY loan_id
)
SELECT loan_id, codes[1] AS city_code, codes[2] AS education_code, codes[3] AS marriage_code, codes[4] AS cross_code,
       wide, (SELECT count(*) FROM levels) AS wide_size,
       coalesce((x1 - avg(x1) FILTER (training) OVER ()) / nullif(stddev_pop(x1) FILTER (training) OVER (), 0), 0)
           AS deep_1,
       coalesce((x3 - avg(x3) FILTER (training) OVER ()) / nullif(stddev_pop(x3) FILTER (training) OVER (), 0), 0)
           AS deep_3
FROM tidy JOIN coded USING (loan_id)
