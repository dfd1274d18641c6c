SELECT *, string_split(header, ',') AS column_names
FROM (VALUES
    ('movies_info', 'id,tconst,title,original_title,release_date,runtime,original_language,status,overview,tagline'),
    ('movies_financials', 'id,budget,revenue'),
    ('movies_metrics', 'id,popularity,vote_average,vote_count,average_rating,num_votes'),
    ('credits_and_tags', 'id,genres,cast_names,directors,writers,production_companies'),
    ('movies_reviews', 'id,nome,nota,comentario')
) AS sources(source_name, header)
