-- uses: silver_readings
SELECT account_id, meter_id, read_timestamp, reading_id, consumption_kwh
FROM silver_readings JOIN meters USING (meter_id)
WHERE read_type = 'A' AND consumption_kwh < 50 AND account_id IS NOT NULL
