SELECT nome_pessoa, count(*) AS quantidade_participacoes
FROM released_films
JOIN film_people USING (sk_movie_id)
WHERE tipo_pessoa = 'Ator' AND data_lancamento >= period_end - INTERVAL 24 MONTH
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 5
