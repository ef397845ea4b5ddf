-- uses: silver_invoices, monthly_invoices
WITH delivered AS (
    SELECT account_id, date_trunc('month', period_start)::DATE AS month, count(*) AS bills,
           sum(amount_pence)::BIGINT AS invoiced_pence
    FROM silver_invoices
    WHERE account_id IS NOT NULL AND period_start IS NOT NULL
    GROUP BY ALL),
metered AS (SELECT account_id, period_start AS month, amount_pence AS metered_pence FROM monthly_invoices)
SELECT account_id, month, coalesce(bills, 0) AS invoice_count, invoiced_pence, metered_pence,
       invoiced_pence - metered_pence AS difference_pence,
       CASE WHEN bills IS NULL THEN 'not_invoiced' WHEN metered_pence IS NULL THEN 'not_metered'
            WHEN invoiced_pence = metered_pence THEN 'equal' ELSE 'differs' END AS outcome
FROM delivered FULL JOIN metered USING (account_id, month)
