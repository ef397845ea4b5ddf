WITH cells(table_name, column_name, cell) AS (
    SELECT 'readings', * FROM (SELECT * EXCLUDE (batch_date) FROM readings)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'readings_drift', * FROM (SELECT * EXCLUDE (batch_date) FROM readings_drift)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'meters', * FROM meters UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM customers UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'tariffs', * FROM tariffs UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'payments', * FROM payments UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*))))
SELECT table_name, column_name, count(cell) AS value_count,
       count(try_cast(regexp_extract(cell, '^ *[+-]?\d+ *$') AS BIGINT)) AS whole_count,
       count(CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS number_count,
       count(try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE)) AS date_count,
       count(try_strptime(regexp_extract(cell, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'))
           AS timestamp_count,
       CASE value_count WHEN 0 THEN 'string' WHEN whole_count THEN 'bigint' WHEN number_count THEN 'double'
            WHEN date_count THEN 'date' WHEN timestamp_count THEN 'timestamp' ELSE 'string'
       END AS inferred_type
FROM cells
GROUP BY table_name, column_name
