-- Every landed record with its fields, and what its file's first record says about it.
SELECT r.*, h.header, len(h.column_names) AS width,
       record_id = min(record_id) OVER file AS is_first,
       arg_min(record_text, record_id) OVER file = h.header AS accepted,
       list_transform(
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
       ) AS fields
FROM landing_records r
LEFT JOIN expected_headers h USING (source_name)
WINDOW file AS (PARTITION BY file_id, source_name, landed_at)
