-- uses: conform_readings
SELECT reading_id, meter_id, read_timestamp, consumption_kwh, read_type,
       CASE WHEN meter_id IS NULL OR meter_id NOT IN (SELECT meter_id FROM meters) THEN 'orphan_meter'
            WHEN consumption_kwh IS NULL THEN 'null_consumption'
            WHEN consumption_kwh < 0 THEN 'negative_consumption'
            WHEN read_timestamp IS NULL THEN 'invalid_timestamp' END AS reject_reason
FROM conform_readings
QUALIFY meter_id IS NULL OR read_timestamp IS NULL OR 1 = row_number() OVER (
    PARTITION BY meter_id, read_timestamp
    ORDER BY reading_id, consumption_kwh NULLS LAST, read_type NULLS LAST)
