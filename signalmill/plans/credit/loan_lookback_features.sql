WITH logs AS (
    SELECT loan_id, if(kind = 'login', op_code, NULL) AS code, if(kind = 'login', op_type, NULL) AS type,
           CASE WHEN kind = 'update' THEN if(upper(changed_field) = '_MOBILEPHONE', '_PHONE', upper(changed_field)) END
               AS field,
           try_cast(replace(event_date, '/', '-') AS DATE) AS day
    FROM loan_logs
    WHERE regexp_full_match(event_date, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
), periods AS (
    SELECT loan_id, listing_date, unnest([7, 30, 60, 90, 120, 150, 180]) AS window_days FROM loans
)
SELECT p.loan_id, window_days,
       count(code) AS logins, count(DISTINCT code) AS login_codes, count(DISTINCT type) AS login_types,
       logins / nullif(login_codes, 0) AS logins_per_code,
       count(field) AS updates, count(DISTINCT field) AS update_fields,
       updates / nullif(update_fields, 0) AS updates_per_field,
       max(if(field = '_IDNUMBER', 1, 0)) AS changed_id_number, max(if(field = '_HASBUYCAR', 1, 0)) AS changed_car,
       max(if(field = '_MARRIAGESTATUSID', 1, 0)) AS changed_marriage, max(if(field = '_PHONE', 1, 0)) AS changed_phone
FROM periods p LEFT JOIN logs l ON l.loan_id = p.loan_id AND listing_date - day BETWEEN 0 AND window_days
GROUP BY p.loan_id, window_days
