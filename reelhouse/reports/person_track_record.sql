SELECT nome_pessoa, tipo_pessoa, count(*) AS films, min(data_lancamento) AS first_release,
       max(data_lancamento) AS last_release, sum(receita_usd)::DECIMAL(28, 2) AS receita_usd,
       avg(nota_media_imdb) AS mean_rating,
       first(id_filme ORDER BY receita_usd DESC, id_filme) FILTER (receita_usd IS NOT NULL) AS top_film_id
FROM film_figures
JOIN film_people USING (sk_movie_id)
GROUP BY ALL
