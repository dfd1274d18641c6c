WITH ids AS (
    SELECT table_name, ingestion_datetime, id_filme, count(*) AS n
    FROM raw_rows
    LEFT JOIN film_ids ON id = field_values[1]
    GROUP BY ALL
), results(table_name, check_name, ingestion_datetime, total_records, failed_records, unknown_records) AS (
    SELECT table_name, 'id_readable', ingestion_datetime, sum(n)::BIGINT, sum(if(id_filme IS NULL, n, 0))::BIGINT, 0
    FROM ids
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'id_unique', ingestion_datetime, sum(n)::BIGINT, count(*) FILTER (n > 1), 0
    FROM ids
    WHERE table_name IN ('movies_info', 'movies_financials', 'movies_metrics')
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'rating_in_range', ingestion_datetime, count(*), count(*) FILTER (number < 0 OR number > 10),
           count(*) - count(number)
    FROM raw_rows
    LEFT JOIN number_texts ON text = field_values[3]
    WHERE table_name IN ('movies_reviews', 'movies_metrics')
    GROUP BY ALL
)
SELECT *, failed_records = 0 AS passed,
       lag(failed_records) OVER (PARTITION BY table_name, check_name ORDER BY ingestion_datetime) AS previous_failed
FROM results
