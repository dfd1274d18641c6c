WITH films AS (
    SELECT * FROM silver_movie_info
    WHERE id_filme IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_filme
        ORDER BY ingestion_datetime DESC, titulo NULLS FIRST, data_lancamento NULLS FIRST, duracao_minutos NULLS FIRST,
                 idioma_original NULLS FIRST, status_filme, sinopse NULLS FIRST) = 1
)
SELECT row_number() OVER (ORDER BY films.id_filme) AS sk_movie_id, id_filme::VARCHAR AS id_filme, titulo,
       data_lancamento, ano_lancamento, duracao_minutos, idioma_original, status_filme, sinopse, ingestion_datetime
FROM films
