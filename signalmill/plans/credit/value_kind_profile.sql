WITH cells AS (
    SELECT column_name, trim(value, ' ') AS value
    FROM loans UNPIVOT (value FOR column_name IN (city, education, marriage_status, job_category, contact))
)
SELECT column_name, CASE
           WHEN regexp_full_match(value, '\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}[-/]\d{1,2}[-/](\d{2}|\d{4})') THEN 'date'
           WHEN regexp_full_match(value, '\d+|\d{1,3}(,\d{2,3})*(\.\d+)?') THEN 'number'
           WHEN regexp_full_match(value, '1?\W*\d{3}\W*[2-9]\d{2}\W*\d{4}') THEN 'phone'
           WHEN regexp_full_match(value, '[\w.-]+@[\w.-]+\.[a-z]{2,5}', 'i') THEN 'email'
           WHEN regexp_full_match(value, '\d+\s*(inch|inches|cm|miles|mil|mi|foot|feet|ft)', 'i') THEN 'length'
           WHEN lower(value) IN ('low', 'medium', 'high', 'small', 'large', 'no', 'yes') THEN 'ordinal'
           ELSE 'text' END AS kind,
       count(*) AS value_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       count(*) OVER (PARTITION BY column_name) > 1 AS mixed
FROM cells
WHERE value <> ''
GROUP BY column_name, kind
