-- uses: silver_readings
SELECT strftime(read_timestamp, '%Y%m%d') AS day_key, nullif(reading_id, '') AS reading_id,
       nullif(meter_id, '') AS meter_id, read_timestamp, consumption_kwh, nullif(read_type, '') AS read_type
FROM silver_readings
