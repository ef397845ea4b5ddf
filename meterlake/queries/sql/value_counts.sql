WITH codes(table_name, column_name, value) AS (
    SELECT 'readings', 'read_type', read_type FROM readings
    UNION ALL SELECT 'readings_drift', 'read_type', read_type FROM readings_drift
    UNION ALL SELECT 'readings_drift', 'source_system', source_system FROM readings_drift
    UNION ALL SELECT 'meters', 'meter_type', meter_type FROM meters
    UNION ALL SELECT 'customers', 'segment', segment FROM customers
    UNION ALL SELECT 'invoices', 'status', status FROM invoices
    UNION ALL SELECT 'payments', 'method', method FROM payments)
SELECT *, count(*) AS row_count FROM codes GROUP BY ALL
