-- uses: silver_readings
WITH centred AS (
    SELECT *, median(consumption_kwh) OVER (PARTITION BY meter_id, slot) AS median_kwh
    FROM (SELECT *, hour(read_timestamp) * 2 + minute(read_timestamp) // 30 AS slot FROM silver_readings)),
spreads AS (
    SELECT meter_id, slot, median(abs(consumption_kwh - median_kwh)) AS mad_kwh
    FROM centred
    GROUP BY ALL
    HAVING count(*) >= 7 AND mad_kwh >= 0.00001)
SELECT reading_id, meter_id, read_timestamp, consumption_kwh, median_kwh, mad_kwh,
       0.6745 * (consumption_kwh - median_kwh) / mad_kwh AS score, is_implausible
FROM centred JOIN spreads USING (meter_id, slot)
WHERE score > 3.5
