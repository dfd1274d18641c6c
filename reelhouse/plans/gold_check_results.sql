-- The rows that a Gold run logs, without the time of the check.
WITH keys(table_name, key_column, value) AS (
    SELECT 'dim_movies', 'sk_movie_id', sk_movie_id FROM gold_dim_movies
    UNION ALL SELECT 'dim_genres', 'sk_genre_id', sk_genre_id FROM gold_dim_genres
    UNION ALL SELECT 'dim_people', 'sk_person_id', sk_person_id FROM gold_dim_people
    UNION ALL SELECT 'dim_companies', 'sk_company_id', sk_company_id FROM gold_dim_companies
    UNION ALL SELECT 'dim_reviews', 'sk_review_id', sk_review_id FROM gold_dim_reviews
    UNION ALL SELECT 'fact_movies_performance', 'sk_movie_id', sk_movie_id FROM gold_fact_performance
), outcomes(table_name, check_name, holds) AS (
    SELECT table_name, 'unicidade_' || key_column, row_number() OVER (PARTITION BY table_name, value) <> 2 FROM keys
    UNION ALL
    SELECT 'fact_movies_performance', 'contagem_registros_valida', sk_movie_id IS NOT NULL FROM gold_fact_performance
)
SELECT 'gold.' || table_name AS table_name, check_name, count(*) AS total_records,
       count(*) FILTER (NOT holds) AS failed_records, failed_records = 0 AS passed
FROM outcomes
GROUP BY outcomes.table_name, check_name
