WITH gaps AS (
    SELECT ano_lancamento, titulo IS NULL AS no_title,
           (receita_usd > 0) IS NOT TRUE AS no_revenue, (orcamento_usd > 0) IS NOT TRUE AS no_budget,
           sk_movie_id NOT IN (SELECT sk_movie_id FROM film_people WHERE tipo_pessoa = 'Ator') AS no_actor,
           sk_movie_id NOT IN (SELECT sk_movie_id FROM film_people WHERE tipo_pessoa = 'Diretor') AS no_director,
           sinopse IS NULL AS no_synopsis
    FROM film_figures
)
SELECT ano_lancamento, count(*) AS documents,
       count(ano_lancamento) FILTER (
           NOT (no_title OR no_revenue OR no_budget OR no_actor OR no_director OR no_synopsis)
       ) AS complete_documents,
       count(*) FILTER (no_title) AS without_titulo, count(*) FILTER (no_revenue) AS without_receita,
       count(*) FILTER (no_budget) AS without_orcamento, count(*) FILTER (no_actor) AS without_actors,
       count(*) FILTER (no_director) AS without_directors, count(*) FILTER (no_synopsis) AS without_sinopse
FROM gaps
GROUP BY ano_lancamento
