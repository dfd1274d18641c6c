SELECT sk_movie_id, sk_genre_id, g.ingestion_datetime
FROM silver_genres g
JOIN catalogue_films USING (id_filme)
JOIN gold_dim_genres USING (nome_genero)
