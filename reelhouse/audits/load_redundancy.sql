WITH dated AS (
    SELECT *, min(ingestion_datetime) OVER (PARTITION BY table_name, field_values) AS first_load FROM raw_rows
)
SELECT table_name, ingestion_datetime, count(*) AS row_count,
       count(DISTINCT field_values) FILTER (first_load = ingestion_datetime) AS new_contents,
       count(DISTINCT field_values) FILTER (first_load < ingestion_datetime) AS resent_contents,
       count(*) - count(DISTINCT field_values) AS repeats_in_load
FROM dated
GROUP BY ALL
