-- uses: fact_billing
SELECT status, count(*) AS invoice_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(amount_pence), 0)::BIGINT AS amount_pence
FROM fact_billing
GROUP BY status
