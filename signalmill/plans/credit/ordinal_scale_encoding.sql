WITH scales (priority, scale, levels) AS (
    VALUES (1, 'small_medium_large',
               ['mini', 'extra small', 'small', 'compact', 'medium', 'large / medium', 'large', 'extra large']),
           (2, 's_m_l', ['xs', 's', 'm', 'l', 'xl', 'xxl', 'xxxl']),
           (3, 'low_medium_high', ['low', 'medium', 'high']),
           (4, 'l_m_h', ['l', 'm', 'h']),
           (5, 'yes_no', ['no', 'yes']),
           (6, 'y_n', ['n', 'y'])
), cells AS (
    SELECT loan_id, column_name, nullif(lower(trim(raw, ' ')), '') AS value
    FROM loans UNPIVOT INCLUDE NULLS (raw FOR column_name IN (city, education, marriage_status, job_category, contact))
), chosen AS (
    SELECT column_name, scale, [level FOR level IN levels IF list_contains(seen, level)] AS occurring
    FROM (SELECT column_name, list(DISTINCT value) AS seen FROM cells GROUP BY ALL), scales
    WHERE len(occurring) > 0
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY len(occurring) DESC, priority) = 1
)
SELECT loan_id, column_name, scale, list_position(occurring, value)::INT AS rank,
       count(rank) OVER whole / count(value) OVER whole AS coverage
FROM cells JOIN chosen USING (column_name)
WINDOW whole AS (PARTITION BY column_name)
