-- uses: meter_days
SELECT region, month,
       (row_number() OVER (PARTITION BY region, month ORDER BY round(kwh, 4) DESC, account_id))::INT AS place,
       account_id, kwh AS total_kwh
FROM (SELECT region, month, account_id, sum(total_kwh) AS kwh FROM meter_days GROUP BY ALL)
WHERE region IS NOT NULL
QUALIFY place <= 10
