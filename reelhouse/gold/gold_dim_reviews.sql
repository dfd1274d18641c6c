SELECT row_number() OVER (ORDER BY sk_movie_id) AS sk_review_id, sk_movie_id,
       count(*)::INTEGER AS qtd_avaliacoes_usuarios,
       (floor(200 * sum(nota_usuario::VARCHAR::DECIMAL(24, 18)) + count(nota_usuario))::HUGEINT
           // nullif(2 * count(nota_usuario), 0)) / 100 AS nota_media_usuarios,
       max(ingestion_datetime) AS ingestion_datetime
FROM silver_reviews
JOIN catalogue_films USING (id_filme)
GROUP BY sk_movie_id
