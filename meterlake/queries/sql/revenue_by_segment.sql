-- uses: attributed_invoices
SELECT segment, count(*) AS invoice_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(amount_pence), 0)::BIGINT AS amount_pence
FROM attributed_invoices
GROUP BY ALL
