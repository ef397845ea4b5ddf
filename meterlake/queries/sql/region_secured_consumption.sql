-- uses: meter_days
WITH granted AS (
    SELECT DISTINCT principal,
           array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(place, ' ')), ' ')], ' ')
               AS region
    FROM (SELECT principal, grant_value AS place FROM access_grants WHERE grant_type = 'region'))
SELECT principal, region, count(*) AS meter_days, count(DISTINCT account_id) AS account_count,
       sum(total_kwh) AS total_kwh
FROM meter_days JOIN granted USING (region)
GROUP BY ALL
