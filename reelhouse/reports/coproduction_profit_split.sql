-- Decimals divide as doubles in this dialect, so a share is rounded in whole cents.
WITH credited AS (
    SELECT nome_produtora, lucro_usd, (lucro_usd::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           count(*) OVER (PARTITION BY sk_movie_id) AS producers
    FROM film_figures
    JOIN film_companies USING (sk_movie_id)
    WHERE status_filme = 'Lançado' AND lucro_usd IS NOT NULL
)
SELECT nome_produtora, count(*) AS films, count(*) FILTER (producers > 1) AS coproductions,
       sum(lucro_usd)::DECIMAL(28, 2) AS full_profit_usd,
       (sum(sign(cents) * ((2 * abs(cents) + producers) // (2 * producers)))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
           AS shared_profit_usd
FROM credited
GROUP BY nome_produtora
