-- uses: explain_duplicates
SELECT count(*) AS repeated_keys, coalesce(sum(row_count - 1), 0)::BIGINT AS duplicates_removed
FROM explain_duplicates
