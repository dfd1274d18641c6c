WITH by_genre AS (
    SELECT * FROM film_figures LEFT JOIN film_genres USING (sk_movie_id)
), entries AS (
    SELECT 'genre_year' AS grain, * FROM by_genre
    UNION ALL BY NAME SELECT 'genre' AS grain, * EXCLUDE (ano_lancamento) FROM by_genre
    UNION ALL BY NAME SELECT 'year' AS grain, * FROM film_figures
    UNION ALL BY NAME SELECT 'total' AS grain, * EXCLUDE (ano_lancamento) FROM film_figures
)
SELECT grain, nome_genero, ano_lancamento, count(*) AS films, sum(receita_usd)::DECIMAL(28, 2) AS receita_usd,
       sum(lucro_usd)::DECIMAL(28, 2) AS lucro_usd, avg(nota_media_imdb) AS mean_rating
FROM entries
GROUP BY ALL
