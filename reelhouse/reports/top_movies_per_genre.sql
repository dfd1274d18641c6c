SELECT nome_genero, ano_lancamento, id_filme, titulo,
       (rank() OVER (cell ORDER BY receita_usd DESC))::INTEGER AS posicao_ranking, receita_usd,
       receita_usd::DOUBLE / (sum(receita_usd) OVER cell)::DOUBLE AS revenue_share
FROM film_figures
JOIN film_genres USING (sk_movie_id)
WHERE ano_lancamento IS NOT NULL AND receita_usd > 0
WINDOW cell AS (PARTITION BY nome_genero, ano_lancamento)
QUALIFY posicao_ranking <= 3
