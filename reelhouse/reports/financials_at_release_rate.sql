SELECT *, (receita_brl - orcamento_brl)::DECIMAL(18, 2) AS lucro_brl
FROM (
    SELECT id_filme, data_lancamento, cotacao_compra,
           TRY_CAST(round(orcamento_usd * cotacao_compra::DECIMAL(20, 4), 2) AS DECIMAL(18, 2)) AS orcamento_brl,
           TRY_CAST(round(receita_usd * cotacao_compra::DECIMAL(20, 4), 2) AS DECIMAL(18, 2)) AS receita_brl
    FROM film_figures
    LEFT JOIN silver_dollar_rates ON data_cotacao = data_lancamento
)
