-- uses: attributed_invoices
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY period_start NULLS LAST, invoice_id))::INT
           AS line_no,
       first_name, last_name, invoice_id, period_start, period_end, total_kwh, tariff_name, amount_pence,
       status, coalesce(sum(amount_pence) OVER (PARTITION BY account_id), 0)::BIGINT AS account_total_pence
FROM attributed_invoices JOIN customers USING (account_id)
