-- uses: conform_readings
SELECT meter_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM conform_readings
WHERE meter_id IS NOT NULL
GROUP BY meter_id
QUALIFY row_estimate * 100 >= total_rows
