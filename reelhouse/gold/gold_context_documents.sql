WITH names AS (
    SELECT sk_movie_id,
           array_to_string((list(nome_pessoa ORDER BY nome_pessoa) FILTER (tipo_pessoa = 'Ator'))[:5], ', ') AS actors,
           string_agg(nome_pessoa, ', ' ORDER BY nome_pessoa) FILTER (tipo_pessoa = 'Diretor') AS directors
    FROM film_people
    GROUP BY sk_movie_id
)
SELECT id_filme AS movie_id, titulo AS title,
       'O filme ' || coalesce(titulo, 'Título não informado')
       || ', lançado no ano de ' || coalesce(ano_lancamento::VARCHAR, 'ano não informado')
       || ', faturou ' || if(receita_usd > 0, format('US$ {:,}', floor(receita_usd)::BIGINT)
                                              || right(receita_usd::VARCHAR, 3), 'valor não informado')
       || ' e teve um custo de ' || if(orcamento_usd > 0, format('US$ {:,}', floor(orcamento_usd)::BIGINT)
                                                          || right(orcamento_usd::VARCHAR, 3), 'valor não informado')
       || '. Estrelado por ' || coalesce(actors, 'elenco não informado')
       || ' e dirigido por ' || coalesce(directors, 'diretor não informado')
       || ', o filme possui a seguinte sinopse: ' || coalesce(sinopse, 'Sinopse não disponível.')
           AS llm_context_document,
       m.ingestion_datetime
FROM gold_dim_movies m
JOIN gold_fact_performance USING (sk_movie_id)
LEFT JOIN names USING (sk_movie_id)
