SELECT titulo, popularidade FROM film_figures ORDER BY popularidade DESC NULLS LAST, sk_movie_id LIMIT 5
