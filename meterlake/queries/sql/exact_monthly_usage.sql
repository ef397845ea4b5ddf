-- uses: billable_readings
SELECT account_id, date_trunc('month', read_timestamp)::DATE AS month,
       sum(consumption_kwh::TEXT::DECIMAL(18, 4)) AS kwh, count(*) AS read_count
FROM billable_readings
GROUP BY ALL
