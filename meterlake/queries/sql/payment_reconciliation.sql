-- uses: silver_invoices, silver_payments
WITH paid AS (
    SELECT i.invoice_id, status, i.amount_pence, count(payment_id) AS payment_count,
           coalesce(sum(p.amount_pence), 0)::BIGINT AS paid_pence
    FROM silver_invoices i LEFT JOIN (SELECT DISTINCT * FROM silver_payments) p USING (invoice_id)
    GROUP BY ALL)
SELECT *, amount_pence - paid_pence AS balance_pence,
       CASE WHEN balance_pence IS NULL THEN 'no_amount' WHEN balance_pence = 0 THEN 'settled'
            WHEN paid_pence = 0 THEN 'unpaid' WHEN balance_pence > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS outcome,
       (status IS NOT DISTINCT FROM 'paid') = (outcome = 'settled') AS status_agrees
FROM paid
