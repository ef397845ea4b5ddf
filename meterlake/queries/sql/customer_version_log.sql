-- uses: customer_versions
SELECT account_id, (row_number() OVER by_day)::INT AS version_no, valid_from, valid_to::TEXT AS valid_to,
       is_current, region, lag(region) OVER by_day AS previous_region,
       CASE WHEN row_number() OVER by_day > 1 THEN concat_ws(',',
           CASE WHEN region IS DISTINCT FROM lag(region) OVER by_day THEN 'region' END,
           CASE WHEN segment IS DISTINCT FROM lag(segment) OVER by_day THEN 'segment' END,
           CASE WHEN tariff_id IS DISTINCT FROM lag(tariff_id) OVER by_day THEN 'tariff_id' END)
       END AS changed
FROM customer_versions
WINDOW by_day AS (PARTITION BY account_id ORDER BY valid_from)
