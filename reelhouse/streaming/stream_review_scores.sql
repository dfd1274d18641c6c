SELECT id_filme, titulo, count(*) AS reviews, count(nota_usuario) AS rated_reviews, avg(nota_usuario) AS mean_rating
FROM silver_reviews
JOIN catalogue_films USING (id_filme)
GROUP BY ALL
