-- uses: conform_readings
WITH deliveries AS (
    SELECT batch_date, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
           count(*) FILTER (consumption_kwh IS NULL) / count(*) AS null_energy_share,
           count(*) FILTER (read_type = 'E') / count(*) AS estimated_share,
           count(*) FILTER (read_timestamp < batch_date) / count(*) AS late_share
    FROM conform_readings
    GROUP BY ALL)
SELECT *, row_count / (SELECT avg(row_count) FROM deliveries earlier
                       WHERE earlier.batch_date BETWEEN d.batch_date - 7 AND d.batch_date - 1) AS volume_ratio
FROM deliveries d
