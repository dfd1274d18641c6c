WITH children(child_table, key_column, value, primary_key) AS (
    SELECT 'dim_reviews', 'sk_movie_id', sk_movie_id, [sk_review_id] FROM gold_dim_reviews
    UNION ALL SELECT 'fact_movies_performance', 'sk_movie_id', sk_movie_id, [sk_movie_id] FROM gold_fact_performance
    UNION ALL SELECT 'bridge_movie_genre', unnest(['sk_movie_id', 'sk_genre_id']), unnest([sk_movie_id, sk_genre_id]),
                     [sk_movie_id, sk_genre_id] FROM gold_bridge_movie_genre
    UNION ALL SELECT 'bridge_movie_person', unnest(['sk_movie_id', 'sk_person_id']),
                     unnest([sk_movie_id, sk_person_id]), [sk_movie_id, sk_person_id] FROM gold_bridge_movie_person
    UNION ALL SELECT 'bridge_movie_company', unnest(['sk_movie_id', 'sk_company_id']),
                     unnest([sk_movie_id, sk_company_id]), [sk_movie_id, sk_company_id] FROM gold_bridge_movie_company
), parents(key_column, value) AS (
    SELECT 'sk_movie_id', sk_movie_id FROM gold_dim_movies
    UNION ALL SELECT 'sk_genre_id', sk_genre_id FROM gold_dim_genres
    UNION ALL SELECT 'sk_person_id', sk_person_id FROM gold_dim_people
    UNION ALL SELECT 'sk_company_id', sk_company_id FROM gold_dim_companies
), links(child_table, key_column, parent_table) AS (VALUES
    ('dim_reviews', 'sk_movie_id', 'dim_movies'), ('fact_movies_performance', 'sk_movie_id', 'dim_movies'),
    ('bridge_movie_genre', 'sk_movie_id', 'dim_movies'), ('bridge_movie_genre', 'sk_genre_id', 'dim_genres'),
    ('bridge_movie_person', 'sk_movie_id', 'dim_movies'), ('bridge_movie_person', 'sk_person_id', 'dim_people'),
    ('bridge_movie_company', 'sk_movie_id', 'dim_movies'), ('bridge_movie_company', 'sk_company_id', 'dim_companies')
), findings AS (
    SELECT child_table, key_column, 'row' AS finding FROM children
    UNION ALL SELECT child_table, key_column, 'orphan' FROM children ANTI JOIN parents USING (key_column, value)
    UNION ALL SELECT child_table, key_column, 'unused'
              FROM links JOIN parents USING (key_column) ANTI JOIN children USING (child_table, key_column, value)
    UNION ALL SELECT child_table, key_column, 'repeat' FROM children
              GROUP BY child_table, key_column, primary_key HAVING count(*) > 1
)
SELECT child_table, key_column, parent_table, count(*) FILTER (finding = 'row') AS child_rows,
       count(*) FILTER (finding = 'orphan') AS orphan_rows, count(*) FILTER (finding = 'unused') AS unused_parents,
       count(*) FILTER (finding = 'repeat') AS repeated_keys, orphan_rows + repeated_keys = 0 AS passed
FROM links
LEFT JOIN findings USING (child_table, key_column)
GROUP BY child_table, key_column, parent_table
