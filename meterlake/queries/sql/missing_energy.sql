-- uses: silver_readings
WITH slots AS (
    SELECT meter_id, floor(epoch(read_timestamp) / 1800)::BIGINT AS slot, sum(consumption_kwh) AS kwh
    FROM silver_readings
    WHERE NOT is_implausible AND read_timestamp::DATE BETWEEN '2024-10-01' AND '2024-11-30'
    GROUP BY ALL),
grid AS (
    SELECT meter_id, kwh,
           coalesce(avg(kwh) OVER (PARTITION BY meter_id, slot % 48), avg(kwh) OVER (PARTITION BY meter_id)) AS usual
    FROM (SELECT meter_id, unnest(generate_series(min(slot), max(slot))) AS slot FROM slots GROUP BY meter_id)
    LEFT JOIN slots USING (meter_id, slot))
SELECT meter_id, count(kwh) AS present_slots, count(*) - count(kwh) AS missing_slots, sum(kwh) AS metered_kwh,
       coalesce(sum(usual) FILTER (kwh IS NULL), 0) AS missing_kwh
FROM grid
GROUP BY meter_id
