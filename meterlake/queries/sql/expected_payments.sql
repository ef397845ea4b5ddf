-- uses: silver_invoices
SELECT invoice_id, account_id, amount_pence, issued_date + 1 AS earliest_date, issued_date + 25 AS latest_date
FROM silver_invoices
WHERE status = 'paid'
