SELECT nome_genero, count(*) AS quantidade_filmes FROM film_genres GROUP BY ALL ORDER BY 2 DESC, 1
