SELECT sk_movie_id, sk_person_id, c.ingestion_datetime
FROM silver_people_companies c
JOIN catalogue_films USING (id_filme)
JOIN gold_dim_people ON nome_pessoa = nome_entidade AND tipo_pessoa = tipo_entidade
