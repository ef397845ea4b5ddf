-- uses: conform_readings
WITH missing AS (
    SELECT meter_id, unnest(range(2928)) AS slot FROM meters
    EXCEPT
    SELECT meter_id, floor(epoch(read_timestamp - TIMESTAMP '2024-10-01') / 1800)::BIGINT
    FROM conform_readings),
runs AS (
    SELECT meter_id, min(slot) AS since, max(slot) AS until
    FROM (SELECT *, slot - row_number() OVER (PARTITION BY meter_id ORDER BY slot) AS run FROM missing)
    GROUP BY meter_id, run)
SELECT meter_id,
       TIMESTAMP '2024-10-01' + to_minutes(30 * since) AS first_missing,
       TIMESTAMP '2024-10-01' + to_minutes(30 * until) AS last_missing,
       until - since + 1 AS missing_slots,
       CASE WHEN since = 0 AND until = 2927 THEN 'silent' WHEN since = 0 THEN 'leading'
            WHEN until = 2927 THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM runs
