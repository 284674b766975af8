WITH texts AS (
    SELECT product_id, field,
           [lower(w) FOR w IN regexp_extract_all(text, '[A-Za-z0-9]{2,}')
            IF lower(w) NOT IN ('the', 'and', 'it', 'is', 'of', 'to', 'for', 'this', 'in', 'with')] AS words
    FROM products UNPIVOT (text FOR field IN (title, description))
), counts AS (
    SELECT product_id, field, term, count(*) AS n
    FROM (SELECT product_id, field,
        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
          FROM texts)
    GROUP BY ALL
)
SELECT product_id, field, term,
       if(field = 'title', if(contains(term, ' '), 1, 1.5), n / sqrt(sum(n * n) OVER (PARTITION BY product_id, field)))
           AS weight
FROM counts
QUALIFY count(*) OVER (PARTITION BY field, term) >= 2
