-- uses: silver_customers
WITH changes AS (
    SELECT account_id, change_id, segment, tariff_id,
           try_cast(regexp_extract(effective_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(region, ' ')), ' ')], ' ')
               AS region
    FROM customer_changes),
days AS (
    SELECT account_id, DATE '2024-09-01' AS day FROM customers
    UNION SELECT account_id, day FROM changes WHERE day > DATE '2024-09-01'),
states AS (
    SELECT c.account_id, first_name, last_name,
           coalesce(arg_max(x.region, (x.day, x.change_id)), any_value(c.region)) AS region,
           coalesce(arg_max(x.segment, (x.day, x.change_id)), any_value(c.segment)) AS segment,
           coalesce(arg_max(x.tariff_id, (x.day, x.change_id)), any_value(c.tariff_id)) AS tariff_id,
           has_email, d.day AS valid_from
    FROM silver_customers c
    JOIN days d ON d.account_id = c.account_id
    LEFT JOIN changes x ON x.account_id = c.account_id AND x.day <= d.day
    GROUP BY c.account_id, first_name, last_name, has_email, d.day),
versions AS (
    SELECT * FROM states
    QUALIFY [region, segment, tariff_id] IS DISTINCT FROM
            lag([region, segment, tariff_id]) OVER (PARTITION BY account_id ORDER BY valid_from))
SELECT *, coalesce(lead(valid_from) OVER by_day - 1, DATE '9999-12-31') AS valid_to,
       lead(valid_from) OVER by_day IS NULL AS is_current
FROM versions
WINDOW by_day AS (PARTITION BY account_id ORDER BY valid_from)
