-- The film dimension with its numeric id.
SELECT * EXCLUDE (ingestion_datetime) REPLACE (id_filme::BIGINT AS id_filme) FROM gold_dim_movies
