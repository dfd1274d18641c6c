SELECT id, ingestion_datetime, sinopse FROM catalogue_entries
