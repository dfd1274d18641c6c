WITH earners AS (
    SELECT id_filme, ano_lancamento, receita_usd,
           (SELECT cotacao_compra::DECIMAL(20, 4) FROM silver_dollar_rates ORDER BY data_cotacao DESC LIMIT 1) AS rate
    FROM film_figures
    WHERE receita_usd IS NOT NULL
)
SELECT ano_lancamento, count(*) AS films, sum(receita_usd)::DECIMAL(28, 2) AS receita_usd,
       sum(TRY_CAST(round(receita_usd * rate, 2) AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS brl_latest_rate,
       sum(TRY_CAST(round(receita_usd * round(rate, 2), 2) AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS brl_rounded_rate,
       sum(receita_brl)::DECIMAL(28, 2) AS brl_release_rate,
       count(*) - count(cotacao_compra) AS films_without_release_rate
FROM earners
JOIN financials_at_release_rate USING (id_filme)
GROUP BY ano_lancamento
