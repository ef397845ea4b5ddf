SELECT tariff_id, tariff_name, tariff_type,
       CASE WHEN regexp_full_match(rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(rate AS DOUBLE)) THEN try_cast(rate AS DOUBLE) END AS unit_rate_pence,
       CASE WHEN regexp_full_match(charge, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(charge AS DOUBLE)) THEN try_cast(charge AS DOUBLE) END
           AS standing_charge_pence_per_day
FROM (SELECT *, unit_rate_pence AS rate, standing_charge_pence_per_day AS charge FROM tariffs)
