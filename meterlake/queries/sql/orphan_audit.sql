WITH links(child_table, child_column, parent) AS (
    VALUES ('readings', 'meter_id', 'meters'), ('readings_drift', 'meter_id', 'meters'),
           ('meters', 'account_id', 'customers'), ('invoices', 'account_id', 'customers'),
           ('payments', 'account_id', 'customers'), ('customers', 'tariff_id', 'tariffs'),
           ('payments', 'invoice_id', 'invoices')),
children(child_table, parent, id) AS (
    SELECT 'readings', 'meters', meter_id FROM readings
    UNION ALL SELECT 'readings_drift', 'meters', meter_id FROM readings_drift
    UNION ALL SELECT 'meters', 'customers', account_id FROM meters
    UNION ALL SELECT 'invoices', 'customers', account_id FROM invoices
    UNION ALL SELECT 'payments', 'customers', account_id FROM payments
    UNION ALL SELECT 'customers', 'tariffs', tariff_id FROM customers
    UNION ALL SELECT 'payments', 'invoices', invoice_id FROM payments),
parents(parent, id) AS (
    SELECT 'meters', meter_id FROM meters
    UNION ALL SELECT 'customers', account_id FROM customers
    UNION ALL SELECT 'tariffs', tariff_id FROM tariffs
    UNION ALL SELECT 'invoices', invoice_id FROM invoices)
SELECT l.child_table, l.child_column, count(c.parent) AS row_count,
       count(c.parent) - count(c.id) AS null_rows, count(c.id) - count(p.id) AS orphan_rows,
       count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_keys
FROM links l
LEFT JOIN children c ON c.child_table = l.child_table AND c.parent = l.parent
LEFT JOIN parents p ON p.parent = c.parent AND p.id = c.id
GROUP BY ALL
