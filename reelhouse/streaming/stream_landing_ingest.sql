SELECT field_values[1] AS id, field_values[2] AS tconst, field_values[3] AS title, field_values[4] AS original_title,
       field_values[5] AS release_date, field_values[6] AS runtime, field_values[7] AS original_language,
       field_values[8] AS status, field_values[9] AS overview, field_values[10] AS tagline, ingestion_datetime
FROM bronze_csv_ingest
WHERE table_name = 'movies_info'
