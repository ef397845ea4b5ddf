-- uses: exact_monthly_usage
SELECT account_id, month, kwh::DOUBLE AS total_kwh, read_count, read_count >= 300 AS is_billable
FROM exact_monthly_usage
