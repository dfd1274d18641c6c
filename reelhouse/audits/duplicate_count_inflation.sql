WITH labels AS (
    SELECT 'genre' AS kind, nome_genero AS label, id_filme FROM silver_genres
    UNION ALL
    SELECT 'actor', nome_entidade, id_filme FROM silver_people_companies WHERE tipo_entidade = 'Ator'
)
SELECT kind, label, count(*) AS films_by_id, count(*) FILTER (kept) AS films_by_work,
       count(*) FILTER (NOT kept) AS inflation
FROM labels
JOIN movie_id_crosswalk USING (id_filme)
GROUP BY ALL
HAVING inflation > 0
