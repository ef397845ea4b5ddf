-- uses: silver_customers
SELECT account_id, first_name, last_name, region, segment, tariff_id, has_email, signup_date
FROM silver_customers
