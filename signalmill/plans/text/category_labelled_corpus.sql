WITH cleaned AS (
    SELECT review_id, split(category_path, '/')[1] AS category,
           replace(review_text, '<br>', ' ').regexp_replace('/:[a-z]+', ' ', 'g').regexp_replace('%[0-9A-Z]+', ' ',
               'g') AS text
    FROM reviews JOIN products USING (product_id)
), tokenised AS (
    SELECT *, [t FOR t IN regexp_extract_all(lower(text), '[\p{L}\p{Nd}]{2,}')
               IF t NOT IN ('the', 'and', 'it', 'is', 'of', 'to', 'for', 'this', 'in', 'with')] AS words
    FROM cleaned
)
SELECT review_id, category,
       '__label__' || regexp_replace(category, '\s', '_', 'g') || ' ' || array_to_string(words, ' ') AS line
FROM tokenised
WHERE category IS NOT NULL AND len(words) > 0
