SELECT canonical_id, count(*) AS reviews, count(*) FILTER (recovered) AS recovered_reviews,
       avg(nota_usuario) AS mean_rating
FROM (
    SELECT canonical_id, nome_usuario, nota_usuario, comentario_usuario, bool_and(id_filme <> canonical_id) AS recovered
    FROM silver_reviews
    JOIN movie_id_crosswalk USING (id_filme)
    WHERE canonical_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
