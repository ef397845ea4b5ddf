-- uses: daily_totals
SELECT d.meter_id, d.date, d.total_kwh, count(*)::INT AS history_days, avg(h.total_kwh) AS mean_kwh,
       (d.total_kwh - avg(h.total_kwh)) / stddev_samp(h.total_kwh) AS z_score
FROM daily_totals d
JOIN daily_totals h ON h.meter_id = d.meter_id AND h.date BETWEEN d.date - 14 AND d.date - 1
GROUP BY d.meter_id, d.date, d.total_kwh
HAVING count(*) >= 7 AND stddev_samp(h.total_kwh) > 0.001 AND abs(z_score) > 3
