-- uses: conform_readings, duplicate_count, reading_gaps, silver_customers, manifest_entries
WITH found(defect, detected) AS (
    SELECT 'estimated_reads', count(*) FROM conform_readings WHERE read_type = 'E'
    UNION ALL SELECT 'null_consumption', count(*) FROM conform_readings WHERE consumption_kwh IS NULL
    UNION ALL SELECT 'negative_consumption', count(*) FROM conform_readings WHERE consumption_kwh < 0
    UNION ALL SELECT 'outlier_spikes', count(*) FROM conform_readings WHERE consumption_kwh > 5
    UNION ALL SELECT 'late_arrivals', count(*) FROM conform_readings WHERE read_timestamp < '2024-10-01'
    UNION ALL SELECT 'orphan_readings', count(*) FROM conform_readings ANTI JOIN meters USING (meter_id)
    UNION ALL SELECT 'schema_drift_batch', count(*) FROM readings_drift
    UNION ALL SELECT 'exact_duplicates', duplicates_removed FROM duplicate_count
    UNION ALL SELECT 'dropped_intervals', coalesce(sum(missing_slots), 0)::BIGINT
              FROM reading_gaps WHERE gap_kind = 'inner'
    UNION ALL SELECT 'missing_email', count(*) FROM silver_customers WHERE NOT has_email
    UNION ALL SELECT 'region_casing', count(*)
              FROM customers c JOIN silver_customers s USING (account_id) WHERE c.region != s.region)
SELECT defect, detected, declared, detected - declared AS difference
FROM found
LEFT JOIN (SELECT defect, sum(declared_count)::BIGINT AS declared FROM manifest_entries GROUP BY ALL)
    USING (defect)
