SELECT payment_id, invoice_id, account_id,
       try_cast(regexp_extract(amount_pence, '^ *[+-]?\d+ *$') AS BIGINT) AS amount_pence,
       try_cast(regexp_extract(paid_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS paid_date,
       lower(trim(method, ' ')) AS method
FROM payments
