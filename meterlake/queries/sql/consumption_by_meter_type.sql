-- uses: silver_readings
SELECT meter_type, sum(consumption_kwh) AS total_kwh, count(DISTINCT meter_id) AS meter_count,
       sum(consumption_kwh) / (SELECT nullif(sum(consumption_kwh), 0) FROM silver_readings) AS energy_share
FROM silver_readings JOIN meters USING (meter_id)
GROUP BY meter_type
