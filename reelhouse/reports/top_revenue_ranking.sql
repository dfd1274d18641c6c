SELECT (rank() OVER (ORDER BY receita_usd DESC))::INTEGER AS posicao_ranking, titulo, receita_usd, receita_brl
FROM film_figures
WHERE receita_usd IS NOT NULL
ORDER BY posicao_ranking, sk_movie_id
LIMIT 10
