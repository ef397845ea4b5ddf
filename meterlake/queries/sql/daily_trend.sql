-- uses: daily_totals
WITH days AS (
    SELECT date, isodow(date) > 5 AS is_weekend, coalesce(sum(total_kwh), 0) AS total_kwh,
           count(meter_id) AS meter_count
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM daily_totals)
    LEFT JOIN daily_totals USING (date)
    GROUP BY date)
SELECT *, avg(total_kwh) OVER (ORDER BY date ROWS 6 PRECEDING) AS week_mean_kwh FROM days
