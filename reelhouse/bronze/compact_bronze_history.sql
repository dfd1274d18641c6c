SELECT table_name, field_values, min(ingestion_datetime) AS first_load, max(ingestion_datetime) AS last_load,
       count(*) AS deliveries
FROM raw_rows
GROUP BY ALL
