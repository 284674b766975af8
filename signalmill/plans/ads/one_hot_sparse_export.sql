WITH fields AS (
    SELECT click_id, label, unnest(range(7)) AS field,
           unnest([creative_id, user_id, position_id, site_set, position_type, connection_type, telecoms_operator])
               AS value
    FROM ad_clicks
), dictionary AS (
    SELECT *, row_number() OVER (ORDER BY field, value NULLS FIRST) AS slot
    FROM (SELECT DISTINCT field, value FROM fields WHERE label IN (0, 1))
)
SELECT click_id, concat_ws(' ', label, string_agg(slot || ':1', ' ' ORDER BY slot)) AS line,
       count(slot)::INT AS active, (SELECT count(*) FROM dictionary) AS width
FROM fields f LEFT JOIN dictionary d ON f.field = d.field AND f.value IS NOT DISTINCT FROM d.value
GROUP BY click_id, label
