SELECT sk_movie_id, nome_genero FROM gold_bridge_movie_genre JOIN gold_dim_genres USING (sk_genre_id)
