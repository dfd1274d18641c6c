SELECT id_filme, titulo, ano_lancamento, status_filme,
       ARRAY(SELECT nome_genero FROM film_genres g WHERE g.sk_movie_id = f.sk_movie_id ORDER BY 1) AS genres,
       ARRAY(SELECT nome_pessoa FROM film_people p WHERE p.sk_movie_id = f.sk_movie_id AND tipo_pessoa = 'Diretor'
             ORDER BY 1) AS directors,
       ARRAY(SELECT nome_produtora FROM film_companies c WHERE c.sk_movie_id = f.sk_movie_id ORDER BY 1) AS companies,
       receita_usd, lucro_usd, popularidade, coalesce(qtd_avaliacoes_usuarios, 0)::BIGINT AS reviews
FROM film_figures f
LEFT JOIN gold_dim_reviews USING (sk_movie_id)
