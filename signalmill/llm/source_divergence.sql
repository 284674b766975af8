WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT + 5 AS weight FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 30
), languages AS (
    SELECT lang, term, 1 + 1000000000 * weight // sum(weight) OVER (PARTITION BY lang) AS share FROM vocabulary
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS share FROM counts
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(p.share - q.share)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares q ON q.lang = b.lang AND q.source = b.source AND q.term = p.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, shares.share - languages.share
    FROM shares JOIN languages USING (lang, term)
    WHERE n > 0 AND shares.share > languages.share
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
