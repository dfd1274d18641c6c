SELECT * FROM catalogue_films JOIN gold_fact_performance USING (sk_movie_id)
