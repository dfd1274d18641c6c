WITH yearly AS (
    SELECT nome_produtora, ano_lancamento, count(*) AS films, sum(lucro_usd)::DECIMAL(28, 2) AS lucro_usd
    FROM film_figures
    JOIN film_companies USING (sk_movie_id)
    WHERE status_filme = 'Lançado' AND ano_lancamento IS NOT NULL AND lucro_usd IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(lucro_usd) FROM yearly earlier
        WHERE earlier.nome_produtora = y.nome_produtora AND y.ano_lancamento - earlier.ano_lancamento BETWEEN 0 AND 4
       )::DECIMAL(28, 2) AS trailing_5y_usd,
       (rank() OVER (PARTITION BY ano_lancamento ORDER BY lucro_usd DESC))::INTEGER AS year_rank
FROM yearly y
