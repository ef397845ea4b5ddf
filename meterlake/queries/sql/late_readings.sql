-- uses: conform_readings
SELECT reading_id, meter_id, read_timestamp, batch_date,
       (batch_date - read_timestamp::DATE)::INT AS days_late,
       read_timestamp < TIMESTAMP '2024-10-01' AS before_window,
       meter_id IS NOT NULL AND min(reading_id) OVER same_key != max(reading_id) OVER same_key AS collides
FROM conform_readings
WINDOW same_key AS (PARTITION BY meter_id, read_timestamp)
QUALIFY read_timestamp < batch_date
