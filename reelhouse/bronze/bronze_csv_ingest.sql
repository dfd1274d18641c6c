SELECT source_name AS table_name, landed_at AS ingestion_datetime, list_resize(fields, width) AS field_values
FROM split_records
WHERE accepted AND NOT is_first AND record_text <> ''
