SELECT reading_id, meter_id, read_timestamp,
       CASE WHEN regexp_full_match(kwh, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(kwh AS DOUBLE)) THEN try_cast(kwh AS DOUBLE) END AS consumption_kwh,
       read_type, batch_date, feed
FROM (
    SELECT reading_id, meter_id, consumption_kwh AS kwh, read_type, batch_date, 'main' AS feed,
           try_strptime(regexp_extract(read_timestamp, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS read_timestamp
    FROM readings
    UNION ALL
    SELECT reading_id, meter_id, kwh, read_type, batch_date, 'drift',
           try_strptime(regexp_extract(ts, '^\d\d/\d\d/\d{4} \d\d:\d\d$'), '%d/%m/%Y %H:%M')
    FROM readings_drift)
