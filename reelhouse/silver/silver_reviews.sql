SELECT id_filme, trim(nome, ' ') AS nome_usuario, CASE WHEN number BETWEEN 0 AND 10 THEN number END AS nota_usuario,
       coalesce(nullif(trim(comentario, ' '), ''), 'Sem comentário') AS comentario_usuario, ingestion_datetime
FROM (SELECT id, nome, nota, comentario, max(ingestion_datetime) AS ingestion_datetime FROM movies_reviews GROUP BY ALL)
LEFT JOIN film_ids USING (id)
LEFT JOIN number_texts ON text = nota
