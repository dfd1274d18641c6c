WITH by_users AS (
    SELECT id_filme, round(avg(nota_usuario), 12) AS rating FROM silver_reviews GROUP BY ALL
)
SELECT nome_genero, count(*) AS films, avg(rating) AS mean_user, avg(nota_media_tmdb) AS mean_tmdb,
       avg(nota_media_imdb) AS mean_imdb,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT nota_media_tmdb) > 1 THEN corr(rating, nota_media_tmdb)
       END AS corr_user_tmdb,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT nota_media_imdb) > 1 THEN corr(rating, nota_media_imdb)
       END AS corr_user_imdb
FROM film_figures
JOIN by_users USING (id_filme)
JOIN film_genres USING (sk_movie_id)
WHERE rating IS NOT NULL AND nota_media_tmdb IS NOT NULL AND nota_media_imdb IS NOT NULL
GROUP BY ALL
