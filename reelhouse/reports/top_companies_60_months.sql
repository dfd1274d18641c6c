SELECT nome_produtora, TRY_CAST(sum(lucro_usd) AS DECIMAL(18, 2)) AS lucro_total_usd
FROM released_films
JOIN film_companies USING (sk_movie_id)
WHERE data_lancamento >= period_end - INTERVAL 60 MONTH
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, 1
LIMIT 5
