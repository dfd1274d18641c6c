WITH landed AS (
    SELECT landed_at, source_name, bool_or(header IS NULL) AS is_unknown, count(DISTINCT file_id) AS files,
           count(DISTINCT file_id) FILTER (accepted) AS accepted_files,
           count(*) FILTER (accepted AND NOT is_first AND record_text <> '') AS records,
           sum(strlen(record_text) + 1)::BIGINT AS bytes
    FROM split_records
    GROUP BY ALL
), expected AS (
    SELECT DISTINCT landed_at, unnest((SELECT list(source_name) FROM expected_headers)) AS source_name FROM landed
)
SELECT landed_at, source_name,
       CASE WHEN is_unknown THEN 'unknown_source' WHEN files IS NULL THEN 'missing'
            WHEN accepted_files = 0 THEN 'rejected' ELSE 'delivered' END AS status,
       coalesce(files, 0) AS files, coalesce(accepted_files, 0) AS accepted_files, coalesce(records, 0) AS records,
       coalesce(bytes, 0) AS bytes
FROM landed
FULL JOIN expected USING (landed_at, source_name)
