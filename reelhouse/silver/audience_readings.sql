-- Every raw reading with its cleaned values and the sign of a shift, if any.
SELECT m.*, id_filme,
       CASE WHEN regexp_matches(popularity, '[A-Za-z]') THEN 'text_in_popularity'
            WHEN regexp_matches(average_rating, '[A-Za-z]') THEN 'text_in_rating'
            WHEN regexp_matches(num_votes, '[A-Za-z]') THEN 'text_in_votes'
            WHEN regexp_full_match(popularity, ' *\d{4} *') AND p.int32 BETWEEN 1800 AND 2099 AND vc.int32 < 30
                THEN 'year_as_popularity'
       END AS reason,
       CASE WHEN reason IS NULL AND p.lenient >= 0 THEN p.lenient END AS popularidade,
       CASE WHEN va.lenient BETWEEN 0 AND 10 THEN va.lenient END AS nota_media_tmdb,
       CASE WHEN vc.int32 >= 0 THEN vc.int32 END AS qtd_votos_tmdb,
       CASE WHEN ar.lenient BETWEEN 0 AND 10 THEN ar.lenient END AS nota_media_imdb,
       CASE WHEN nv.int32 >= 0 THEN nv.int32 END AS qtd_votos_imdb
FROM movies_metrics m
LEFT JOIN film_ids USING (id)
LEFT JOIN number_texts p ON p.text = popularity
LEFT JOIN number_texts va ON va.text = vote_average
LEFT JOIN number_texts vc ON vc.text = vote_count
LEFT JOIN number_texts ar ON ar.text = average_rating
LEFT JOIN number_texts nv ON nv.text = num_votes
