-- uses: conform_readings, duplicate_count, silver_readings, silver_quarantine
SELECT *, main_rows + drift_rows = conformed_rows
          AND conformed_rows = duplicates_removed + clean_rows + quarantined_rows AS is_balanced
FROM (SELECT (SELECT count(*) FROM readings) AS main_rows,
             (SELECT count(*) FROM readings_drift) AS drift_rows,
             (SELECT count(*) FROM conform_readings) AS conformed_rows,
             (SELECT duplicates_removed FROM duplicate_count) AS duplicates_removed,
             (SELECT count(*) FROM silver_readings) AS clean_rows,
             (SELECT count(*) FROM silver_quarantine) AS quarantined_rows)
