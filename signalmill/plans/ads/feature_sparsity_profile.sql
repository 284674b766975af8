WITH fields AS (
    SELECT unnest(range(7)) AS field,
           unnest([creative_id, user_id, position_id, site_set, position_type, connection_type, telecoms_operator])
               AS value
    FROM ad_clicks
    WHERE label IN (0, 1)
), counted AS (
    SELECT count(*) AS frequency FROM fields GROUP BY field, value
)
SELECT coalesce(list_min([1 << p FOR p IN range(11) IF (1 << p) >= frequency]), -1)::INT AS bucket,
       count(*) AS features, sum(frequency)::BIGINT AS occurrences, 7 / (SELECT count(*) FROM counted) AS density
FROM counted
GROUP BY bucket
