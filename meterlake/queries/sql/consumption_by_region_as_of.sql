-- uses: meter_days
SELECT region, sum(total_kwh) AS total_kwh, count(*) AS meter_days,
       count(DISTINCT account_id) AS account_count
FROM meter_days
GROUP BY region
