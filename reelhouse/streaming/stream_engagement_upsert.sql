SELECT id AS raw_id, id_filme, popularidade, nota_media_tmdb, qtd_votos_tmdb, nota_media_imdb, qtd_votos_imdb,
       ingestion_datetime
FROM audience_readings
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingestion_datetime DESC, popularity NULLS FIRST, vote_average NULLS FIRST, vote_count NULLS FIRST,
             average_rating NULLS FIRST, num_votes NULLS FIRST) = 1
