-- uses: silver_readings, silver_quarantine, silver_invoices, silver_payments
SELECT 'readings' AS table_name, count(*) AS row_count, sum(consumption_kwh) AS total_kwh,
       NULL::BIGINT AS amount_pence
FROM silver_readings
UNION ALL SELECT 'readings_quarantine', count(*), sum(consumption_kwh), NULL FROM silver_quarantine
UNION ALL SELECT 'customers', count(*), NULL, NULL FROM customers
UNION ALL SELECT 'meters', count(*), NULL, NULL FROM meters
UNION ALL SELECT 'tariffs', count(*), NULL, NULL FROM tariffs
UNION ALL SELECT 'invoices', count(*), sum(total_kwh), sum(amount_pence)::BIGINT FROM silver_invoices
UNION ALL SELECT 'payments', count(*), NULL, sum(amount_pence)::BIGINT FROM silver_payments
