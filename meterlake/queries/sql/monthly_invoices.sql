-- uses: exact_monthly_usage, silver_tariffs
-- Rounding is half to even: a value halfway above an even number is cut off rather than rounded.
WITH priced AS (
    SELECT account_id, month, kwh * 100 AS hundredths,
           kwh * unit_rate_pence::TEXT::DECIMAL(18, 3)
               + standing_charge_pence_per_day::TEXT::DECIMAL(18, 3) * day(last_day(month)) AS pence
    FROM exact_monthly_usage JOIN customers USING (account_id) JOIN silver_tariffs USING (tariff_id)
    WHERE read_count >= 300)
SELECT 'INV-' || (500000 + row_number() OVER (ORDER BY account_id, month)) AS invoice_id, account_id,
       month AS period_start, last_day(month) AS period_end,
       if(hundredths % 2 = 0.5, trunc(hundredths), round(hundredths))::DOUBLE / 100 AS total_kwh,
       if(abs(pence) % 2 = 0.5, trunc(pence), round(pence))::BIGINT AS amount_pence,
       last_day(month) + 5 AS issued_date
FROM priced
WHERE pence IS NOT NULL
