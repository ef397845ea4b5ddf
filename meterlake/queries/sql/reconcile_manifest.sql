-- uses: silver_quarantine, manifest_entries
WITH counts AS (
    SELECT reject_reason,
           (SELECT count(*) FROM silver_quarantine q WHERE q.reject_reason = r.reject_reason) AS caught,
           (SELECT coalesce(sum(declared_count), 0)::BIGINT FROM manifest_entries e WHERE e.defect = r.defect)
               AS declared
    FROM (VALUES ('orphan_meter', 'orphan_readings'),
                 ('null_consumption', 'null_consumption'),
                 ('negative_consumption', 'negative_consumption')) AS r(reject_reason, defect))
SELECT *, caught - declared AS difference FROM counts
