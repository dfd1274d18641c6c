WITH best AS (
    SELECT *,
           (SELECT cotacao_compra::DECIMAL(20, 4) FROM silver_dollar_rates ORDER BY data_cotacao DESC LIMIT 1) AS rate
    FROM delivered_figures
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY receita_usd DESC NULLS LAST, orcamento_usd DESC NULLS LAST, ingestion_datetime DESC) = 1
)
SELECT id AS raw_id, id_filme, orcamento_usd, receita_usd,
       TRY_CAST(round(orcamento_usd * rate, 2) AS DECIMAL(18, 2)) AS orcamento_brl,
       TRY_CAST(round(receita_usd * rate, 2) AS DECIMAL(18, 2)) AS receita_brl,
       (receita_usd - orcamento_usd)::DECIMAL(18, 2) AS lucro_usd,
       (receita_brl - orcamento_brl)::DECIMAL(18, 2) AS lucro_brl,
       -- Decimals divide as doubles in this dialect, so the margin is rounded in whole cents.
       TRY_CAST((sign(lucro_usd)
                 * ((abs(lucro_usd)::DECIMAL(30, 2) * 2000000 + receita_usd::DECIMAL(30, 2) * 100)::HUGEINT
                    // nullif(receita_usd::DECIMAL(30, 2) * 200, 0)::HUGEINT))::DECIMAL(30, 0) * 0.01
                AS DECIMAL(18, 2)) AS margem_lucro_percentual,
       ingestion_datetime
FROM best
