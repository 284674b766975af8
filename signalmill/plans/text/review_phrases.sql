-- Without look-around, the text is cut into words and gaps; a phrase is every other link in a chain of names.
WITH cut AS (
    SELECT review_id, product_id,
           regexp_extract_all(regexp_replace(review_text, '[\t-\r ]+', ' ', 'g'), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')
               AS pieces
    FROM reviews
), links AS (
    SELECT review_id, product_id, place, lag(piece) OVER w || '_' || lead(piece) OVER w AS phrase
    FROM (SELECT review_id, product_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM cut)
    WINDOW w AS (PARTITION BY review_id ORDER BY place)
    QUALIFY piece = ' ' AND regexp_full_match(phrase, '[A-Z][a-z]{1,39}_[A-Z][a-z]{1,39}')
), found AS (
    FROM (SELECT *, place - 2 * row_number() OVER (PARTITION BY review_id ORDER BY place) AS chain FROM links)
    QUALIFY row_number() OVER (PARTITION BY review_id, chain ORDER BY place) % 2 = 1
)
SELECT phrase, count(*) AS occurrences, count(DISTINCT review_id) AS reviews, count(DISTINCT product_id) AS products
FROM found
GROUP BY phrase
