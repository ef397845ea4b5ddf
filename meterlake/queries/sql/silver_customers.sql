SELECT account_id, first_name, last_name, nullif(lower(trim(email, ' ')), '') AS email, postcode,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(region, ' ')), ' ')], ' ')
           AS region,
       tariff_id, segment,
       try_cast(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
       coalesce(trim(email, ' ') != '', false) AS has_email
FROM customers
