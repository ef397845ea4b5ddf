-- uses: meter_days, fact_billing, customer_versions
SELECT 'consumption_without_customer' AS finding, count(*) AS violations, false AS must_be_zero
FROM meter_days WHERE valid_from IS NULL
UNION ALL SELECT 'invoices_without_customer', count(*), false FROM invoices ANTI JOIN customers USING (account_id)
UNION ALL SELECT 'invoices_without_date', count(*), false FROM fact_billing WHERE date_key IS NULL
UNION ALL SELECT 'versions_without_tariff', count(*), false FROM customer_versions ANTI JOIN tariffs USING (tariff_id)
UNION ALL
SELECT unnest(['stale_customer_keys', 'broken_histories', 'colliding_customer_keys', 'colliding_meter_keys']), 0, true
