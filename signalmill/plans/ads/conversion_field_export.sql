WITH named AS (
    SELECT click_id, label, [
        'creative_id-' || creative_id, 'position_id-' || position_id, 'connection_type-' || connection_type,
        'telecoms_operator-' || telecoms_operator, 'advertiser_id-' || advertiser_id, 'app_id-' || app_id,
        'age-' || age, 'gender-' || gender,
        'user_clicks-' || floor(ln(1 + count(*) OVER (PARTITION BY user_id)) ** 2)::BIGINT] AS texts
    FROM ad_clicks LEFT JOIN ad_creatives USING (creative_id) LEFT JOIN user_profiles USING (user_id)
), hashed AS (
    SELECT click_id, label, unnest(range(9)) AS field, md5(unnest(texts)) AS digest FROM named
), indexed AS (
    SELECT *, ((('0x' || digest[1:16])::UBIGINT % 99999)::HUGEINT * 18446744073709551616
               + ('0x' || digest[17:32])::UBIGINT) % 99999 + 1 AS slot
    FROM hashed
)
SELECT click_id, if(label = -1, 'test', 'train') AS split,
       if(label = 0, '0 ', '1 ') || string_agg(field || ':' || slot || ':1', ' ' ORDER BY field) AS line
FROM indexed
GROUP BY click_id, label
