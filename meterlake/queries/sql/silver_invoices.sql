SELECT invoice_id, account_id,
       try_cast(regexp_extract(period_start, '^\d{4}-\d\d-\d\d$') AS DATE) AS period_start,
       try_cast(regexp_extract(period_end, '^\d{4}-\d\d-\d\d$') AS DATE) AS period_end,
       CASE WHEN isfinite(total_kwh) THEN total_kwh END AS total_kwh, amount_pence,
       try_cast(regexp_extract(issued_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS issued_date,
       lower(trim(status, ' ')) AS status
FROM invoices
