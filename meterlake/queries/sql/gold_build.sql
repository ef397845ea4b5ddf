-- uses: dim_date, customer_versions, meter_days, fact_billing
SELECT 'fact_billing' AS table_name, count(*) AS row_count, count(DISTINCT date_key) AS key_count,
       sum(total_kwh) AS total_kwh, sum(amount_pence)::BIGINT AS amount_pence
FROM fact_billing
UNION ALL
SELECT 'fact_consumption', count(*), count(DISTINCT account_id || '|' || valid_from), sum(total_kwh), NULL
FROM meter_days
UNION ALL SELECT 'dim_date', count(*), count(*), NULL, NULL FROM dim_date
UNION ALL SELECT 'dim_meter', count(*), count(*), NULL, NULL FROM meters
UNION ALL SELECT 'dim_tariff', count(*), count(*), NULL, NULL FROM tariffs
UNION ALL SELECT 'dim_customer', count(*), count(*), NULL, NULL FROM customer_versions
