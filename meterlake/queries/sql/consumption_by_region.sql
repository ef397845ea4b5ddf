-- uses: silver_readings, silver_customers
SELECT region, sum(consumption_kwh) AS total_kwh,
       (rank() OVER (ORDER BY round(sum(consumption_kwh), 4) DESC))::INT AS energy_rank
FROM silver_readings JOIN meters USING (meter_id) JOIN silver_customers USING (account_id)
GROUP BY region
