WITH RECURSIVE parts AS (
    SELECT sk_movie_id, nome_pessoa FROM film_people WHERE tipo_pessoa = 'Ator'
), reached(nome_pessoa, distance) USING KEY (nome_pessoa) AS (
    (SELECT nome_pessoa, 0 FROM parts GROUP BY nome_pessoa ORDER BY count(*) DESC, nome_pessoa LIMIT 1)
    UNION ALL
    SELECT DISTINCT parts.nome_pessoa, distance + 1
    FROM (SELECT DISTINCT sk_movie_id, distance FROM reached JOIN parts USING (nome_pessoa))
    JOIN parts USING (sk_movie_id)
    WHERE parts.nome_pessoa NOT IN (SELECT nome_pessoa FROM recurring.reached)
)
SELECT nome_pessoa, distance FROM (SELECT DISTINCT nome_pessoa FROM parts) LEFT JOIN reached USING (nome_pessoa)
