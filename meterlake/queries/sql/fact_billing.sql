-- uses: silver_invoices
SELECT invoice_id, account_id, strftime(issued_date, '%Y%m%d')::INT AS date_key, period_start, period_end,
       total_kwh, amount_pence, status
FROM silver_invoices
