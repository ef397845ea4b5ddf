-- uses: tagged_readings
SELECT reading_id, meter_id, read_timestamp, consumption_kwh, read_type,
       read_type = 'E' AS is_estimated, consumption_kwh > 5 AS is_implausible
FROM tagged_readings
WHERE reject_reason IS NULL
