-- uses: silver_readings, monthly_usage, monthly_invoices
SELECT r.month,
       CASE WHEN read_type IS DISTINCT FROM 'A' THEN 'not_actual'
            WHEN consumption_kwh >= 50 THEN 'over_cap'
            WHEN c.account_id IS NULL THEN 'no_account'
            WHEN NOT u.is_billable THEN 'low_coverage'
            WHEN i.invoice_id IS NULL THEN 'no_rate'
            ELSE 'billed' END AS outcome,
       count(*) AS read_count, sum(consumption_kwh) AS total_kwh
FROM (SELECT *, date_trunc('month', read_timestamp)::DATE AS month
      FROM silver_readings JOIN meters USING (meter_id)) r
LEFT JOIN customers c ON c.account_id = r.account_id
LEFT JOIN monthly_usage u ON u.account_id = r.account_id AND u.month = r.month
LEFT JOIN monthly_invoices i ON i.account_id = r.account_id AND i.period_start = r.month
GROUP BY ALL
