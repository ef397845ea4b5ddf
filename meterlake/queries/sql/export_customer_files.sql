-- uses: dim_customer_snapshot
SELECT 'json' AS file_format, * FROM dim_customer_snapshot
UNION ALL
SELECT 'csv', nullif(COLUMNS(* EXCLUDE (has_email, signup_date)), ''), has_email, signup_date
FROM dim_customer_snapshot
