-- uses: daily_totals, customer_versions
SELECT d.*, m.account_id, m.meter_type, v.valid_from, v.region, v.segment,
       date_trunc('month', d.date)::DATE AS month
FROM daily_totals d
JOIN meters m USING (meter_id)
LEFT JOIN customer_versions v ON v.account_id = m.account_id AND d.date BETWEEN v.valid_from AND v.valid_to
