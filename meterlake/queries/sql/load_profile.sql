-- uses: silver_readings, meter_days
SELECT segment, meter_type, isodow(date) > 5 AS is_weekend,
       (hour(read_timestamp) * 2 + minute(read_timestamp) // 30)::INT AS slot,
       count(*) AS read_count, avg(consumption_kwh) AS mean_kwh, median(consumption_kwh) AS median_kwh
FROM silver_readings r
JOIN meter_days d ON d.meter_id = r.meter_id AND d.date = r.read_timestamp::DATE
WHERE read_type = 'A' AND NOT is_implausible
GROUP BY ALL
