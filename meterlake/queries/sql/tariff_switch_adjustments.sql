-- uses: monthly_invoices, billable_readings, customer_versions, silver_tariffs
WITH days AS (
    SELECT account_id, period_start AS month, amount_pence, tariff_id AS billed_tariff,
           unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day
    FROM monthly_invoices JOIN customers USING (account_id)),
used AS (
    SELECT account_id, read_timestamp::DATE AS day, sum(consumption_kwh::TEXT::DECIMAL(18, 4)) AS kwh
    FROM billable_readings
    GROUP BY ALL),
charges AS (
    SELECT d.account_id, month, amount_pence, v.tariff_id != billed_tariff AS is_switched,
           coalesce(kwh, 0) * unit_rate_pence::TEXT::DECIMAL(18, 3)
               + standing_charge_pence_per_day::TEXT::DECIMAL(18, 3) AS charge
    FROM days d
    LEFT JOIN used USING (account_id, day)
    LEFT JOIN customer_versions v ON v.account_id = d.account_id AND day BETWEEN valid_from AND valid_to
    LEFT JOIN silver_tariffs t ON t.tariff_id = coalesce(v.tariff_id, billed_tariff))
SELECT account_id, month, switched_days, amount_pence AS billed_pence,
       if(abs(pence) % 2 = 0.5, trunc(pence), round(pence))::BIGINT AS repriced_pence,
       repriced_pence - billed_pence AS adjustment_pence
FROM (SELECT account_id, month, amount_pence, count(*) FILTER (is_switched) AS switched_days,
             CASE WHEN count(charge) = count(*) THEN sum(charge) END AS pence
      FROM charges
      GROUP BY account_id, month, amount_pence)
WHERE switched_days > 0
