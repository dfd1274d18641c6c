SELECT file_id, source_name, landed_at, count(*) FILTER (NOT is_first AND record_text <> '') AS rows_loaded
FROM split_records
WHERE accepted
GROUP BY ALL
