WITH money AS (
    SELECT * FROM silver_financials
    QUALIFY row_number() OVER (
        PARTITION BY id_filme
        ORDER BY receita_usd DESC NULLS LAST, orcamento_usd DESC NULLS LAST, ingestion_datetime DESC) = 1
), audience AS (
    SELECT * FROM silver_engagement
    QUALIFY row_number() OVER (
        PARTITION BY id_filme
        ORDER BY ingestion_datetime DESC, popularidade NULLS FIRST, nota_media_tmdb NULLS FIRST,
                 qtd_votos_tmdb NULLS FIRST, nota_media_imdb NULLS FIRST, qtd_votos_imdb NULLS FIRST) = 1
)
SELECT sk_movie_id, orcamento_usd, receita_usd, lucro_usd, orcamento_brl, receita_brl, lucro_brl, popularidade,
       nota_media_tmdb, qtd_votos_tmdb, nota_media_imdb, qtd_votos_imdb,
       coalesce(money.ingestion_datetime, audience.ingestion_datetime) AS ingestion_datetime
FROM catalogue_films
LEFT JOIN money USING (id_filme)
LEFT JOIN audience USING (id_filme)
