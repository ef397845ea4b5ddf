WITH entries AS (
    SELECT manifest_id, body, unnest(map_entries(try_cast(body -> 'defects' AS MAP(TEXT, JSON)))) AS entry
    FROM (SELECT manifest_id, try_cast(body AS JSON) AS body FROM dq_manifests))
SELECT manifest_id, entry.key AS defect, try_cast(entry.value ->> 'count' AS BIGINT) AS declared_count,
       entry.value ->> 'rule' AS rule, entry.value ->> 'file' AS file,
       coalesce(json_array_length(entry.value, 'sample_ids'), 0)::INT AS sample_count,
       try_cast(body ->> 'total_clean_readings' AS BIGINT) AS total_clean_readings
FROM entries
