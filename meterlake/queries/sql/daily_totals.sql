-- uses: silver_readings
SELECT meter_id, read_timestamp::DATE AS date, sum(consumption_kwh) AS total_kwh, count(*) AS reading_count,
       count(*) FILTER (is_estimated) AS estimated_count,
       count(*) FILTER (is_implausible) AS implausible_count
FROM silver_readings
GROUP BY ALL
