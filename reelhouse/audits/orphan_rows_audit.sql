WITH ids AS (
    SELECT 'silver_financials' AS table_name, id_filme FROM silver_financials
    UNION ALL SELECT 'silver_engagement', id_filme FROM silver_engagement
    UNION ALL SELECT 'silver_reviews', id_filme FROM silver_reviews
    UNION ALL SELECT 'silver_genres', id_filme FROM silver_genres
    UNION ALL SELECT 'silver_people_companies', id_filme FROM silver_people_companies
)
SELECT table_name,
       CASE WHEN id_filme IS NULL THEN 'no_id'
            WHEN id_filme IN (SELECT id_filme FROM catalogue_films) THEN 'linked'
            WHEN id_filme IN (SELECT id_filme FROM catalogue_entries) THEN 'discarded_duplicate'
            ELSE 'unknown_id'
       END AS fate,
       count(*) AS row_count, count(DISTINCT id_filme) AS film_ids
FROM ids
GROUP BY 1, 2
