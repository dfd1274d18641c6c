WITH parts AS (
    SELECT sk_movie_id, nome_pessoa, count(*) OVER (PARTITION BY nome_pessoa) AS films
    FROM film_people
    WHERE tipo_pessoa = 'Ator'
    QUALIFY films > 1
)
SELECT a.nome_pessoa AS actor_a, b.nome_pessoa AS actor_b, count(*) AS shared_films,
       count(*) / (a.films + b.films - count(*)) AS overlap
FROM parts a
JOIN parts b ON a.sk_movie_id = b.sk_movie_id AND a.nome_pessoa < b.nome_pessoa
GROUP BY actor_a, actor_b, a.films, b.films
HAVING count(*) >= 2
