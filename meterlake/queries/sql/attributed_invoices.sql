-- uses: fact_billing, customer_versions
SELECT f.*, v.segment, v.tariff_id, t.tariff_name
FROM fact_billing f
LEFT JOIN customer_versions v
    ON v.account_id = f.account_id AND f.period_end BETWEEN v.valid_from AND v.valid_to
LEFT JOIN tariffs t ON t.tariff_id = v.tariff_id
