-- The rows of the five catalogue tables under one set of columns.
SELECT 'movies_info' AS table_name, ingestion_datetime,
       [id, tconst, title, original_title, release_date, runtime, original_language, status, overview, tagline]
           AS field_values
FROM movies_info
UNION ALL
SELECT 'movies_financials', ingestion_datetime, [id, budget, revenue] FROM movies_financials
UNION ALL
SELECT 'movies_metrics', ingestion_datetime, [id, popularity, vote_average, vote_count, average_rating, num_votes]
FROM movies_metrics
UNION ALL
SELECT 'credits_and_tags', ingestion_datetime, [id, genres, cast_names, directors, writers, production_companies]
FROM credits_and_tags
UNION ALL
SELECT 'movies_reviews', ingestion_datetime, [id, nome, nota, comentario] FROM movies_reviews
