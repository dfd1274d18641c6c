SELECT record_id, file_id, source_name,
       CASE WHEN header IS NULL THEN 'unknown_source'
            WHEN NOT accepted THEN 'bad_header'
            WHEN record_text = '' THEN NULL
            WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'bad_quoting'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
       END AS reason,
       CASE WHEN reason LIKE 'too%' THEN len(fields)::INTEGER END AS field_count,
       record_text
FROM split_records
WHERE reason IS NOT NULL
