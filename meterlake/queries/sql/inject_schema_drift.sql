-- uses: silver_readings
SELECT reading_id, meter_id, strftime(read_timestamp, '%d/%m/%Y %H:%M') AS ts, consumption_kwh AS kwh,
       read_type, 'legacy_hh_v1' AS source_system
FROM silver_readings
WHERE read_timestamp::DATE = (
    SELECT day FROM (SELECT DISTINCT read_timestamp::DATE AS day FROM silver_readings)
    QUALIFY row_number() OVER (ORDER BY day) - 1 = count(*) OVER () // 2)
