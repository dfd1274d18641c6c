SELECT sk_movie_id, sk_company_id, c.ingestion_datetime
FROM silver_people_companies c
JOIN catalogue_films USING (id_filme)
JOIN gold_dim_companies ON nome_produtora = nome_entidade
WHERE tipo_entidade = 'Produtora'
