-- uses: meter_days
SELECT grouping(region, meter_type, month)::INT AS rolled_up, region, meter_type, month,
       sum(total_kwh) AS total_kwh, count(DISTINCT meter_id) AS meter_count,
       sum(estimated_count) / sum(reading_count) AS estimated_share
FROM meter_days
GROUP BY CUBE (region, meter_type, month)
HAVING count(*) > 0
