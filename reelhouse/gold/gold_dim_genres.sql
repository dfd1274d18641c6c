SELECT row_number() OVER (ORDER BY nome_genero) AS sk_genre_id, nome_genero,
       max(ingestion_datetime) AS ingestion_datetime
FROM silver_genres
GROUP BY nome_genero
