SELECT sk_movie_id, nome_produtora FROM gold_bridge_movie_company JOIN gold_dim_companies USING (sk_company_id)
