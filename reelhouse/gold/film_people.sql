SELECT sk_movie_id, nome_pessoa, tipo_pessoa FROM gold_bridge_movie_person JOIN gold_dim_people USING (sk_person_id)
