WITH entries AS (
    SELECT id_filme, reason, timezone('UTC', ingestion_datetime)::DATE - unnest([0, 1, 2]) AS first_day
    FROM audience_readings
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, count(*) AS row_count,
       count(*) - count(id_filme) AS no_id_rows, count(reason) AS shifted_rows, 20 * count(reason) > count(*) AS alert
FROM entries
GROUP BY first_day
