-- uses: attributed_invoices
SELECT tariff_id, tariff_name, count(*) AS invoice_count, coalesce(sum(total_kwh), 0) AS total_kwh,
       coalesce(sum(amount_pence), 0)::BIGINT AS amount_pence
FROM attributed_invoices
GROUP BY ALL
