SELECT meter_id, account_id, meter_type, supply_id,
       try_cast(regexp_extract(install_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS install_date,
       CASE WHEN regexp_full_match(base_load_kw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(base_load_kw AS DOUBLE)) THEN try_cast(base_load_kw AS DOUBLE) END
           AS base_load_kw
FROM meters
