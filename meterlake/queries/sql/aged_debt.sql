-- uses: silver_invoices, silver_payments, customer_versions
WITH balances AS (
    SELECT i.account_id, DATE '2024-12-31' - issued_date AS age,
           i.amount_pence - coalesce(sum(p.amount_pence), 0) AS balance
    FROM silver_invoices i
    LEFT JOIN (SELECT DISTINCT * FROM silver_payments WHERE paid_date <= '2024-12-31') p USING (invoice_id)
    WHERE issued_date <= '2024-12-31'
    GROUP BY i.invoice_id, i.account_id, issued_date, i.amount_pence)
SELECT region,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            ELSE '91+' END AS age_band,
       count(*) AS invoice_count, sum(balance)::BIGINT AS balance_pence
FROM balances
LEFT JOIN (SELECT * FROM customer_versions WHERE DATE '2024-12-31' BETWEEN valid_from AND valid_to)
    USING (account_id)
WHERE balance > 0
GROUP BY ALL
