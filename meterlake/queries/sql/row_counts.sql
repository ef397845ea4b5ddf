SELECT 'readings' AS table_name, count(*) AS row_count FROM readings
UNION ALL SELECT 'readings_drift', count(*) FROM readings_drift
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'meters', count(*) FROM meters
UNION ALL SELECT 'tariffs', count(*) FROM tariffs
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'payments', count(*) FROM payments
