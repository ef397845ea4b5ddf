-- uses: silver_readings, meter_days
WITH slots AS (
    SELECT region, date, time_bucket(INTERVAL 30 MINUTE, read_timestamp) AS slot, sum(consumption_kwh) AS kwh
    FROM silver_readings r
    JOIN meter_days d ON d.meter_id = r.meter_id AND d.date = r.read_timestamp::DATE
    WHERE meter_type = 'electricity' AND NOT is_implausible AND region IS NOT NULL
    GROUP BY ALL)
SELECT region, date, first(slot ORDER BY round(kwh, 4) DESC, slot) AS peak_start,
       2 * first(kwh ORDER BY round(kwh, 4) DESC, slot) AS peak_kw, sum(kwh) AS total_kwh,
       total_kwh / nullif(24 * peak_kw, 0) AS load_factor
FROM slots
GROUP BY region, date
