-- uses: silver_invoices, silver_payments
SELECT DISTINCT payment_id, invoice_id, i.account_id, i.amount_pence AS invoice_pence,
       p.amount_pence AS paid_pence, (paid_date - issued_date)::INT AS days_to_pay
FROM silver_payments p JOIN silver_invoices i USING (invoice_id)
WHERE paid_date - issued_date BETWEEN 1 AND 25
