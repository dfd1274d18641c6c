WITH cells AS (
    SELECT table_name, timezone('UTC', ingestion_datetime)::DATE AS load_day, unnest(column_names) AS column_name,
           unnest(field_values) AS text
    FROM raw_rows
    JOIN expected_headers ON source_name = table_name
), judged AS (
    SELECT *, trim(text, ' ') AS bare, upper(bare) IN (FROM placeholders) AS is_absent FROM cells
)
SELECT table_name, column_name, load_day, count(*) AS row_count, count(*) - count(text) AS null_values,
       count(*) FILTER (bare = '') AS blank_values, count(*) FILTER (is_absent AND bare <> '') AS placeholder_values,
       count(*) FILTER (NOT is_absent AND bare <> text) AS padded_values, max(length(text))::INTEGER AS max_length
FROM judged
GROUP BY ALL
