-- Every non-empty item of every list, with the reason for which it is rejected, if any.
WITH lists AS (
    UNPIVOT credits_and_tags ON genres, cast_names, directors, writers, production_companies
    INTO NAME column_name VALUE list
), pieces AS (
    SELECT id, ingestion_datetime, column_name, unnest(string_split_regex(list, '[,;|]')) AS piece FROM lists
)
SELECT id_filme, ingestion_datetime, column_name, trim(translate(piece, '"''[]{}', ''), ' ') AS item,
       CASE WHEN upper(item) IN (FROM placeholders) THEN 'placeholder'
            WHEN column_name = 'genres' THEN
                CASE WHEN item NOT IN ('Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama',
                                       'Family', 'Fantasy', 'History', 'Horror', 'Music', 'Mystery', 'Romance',
                                       'Science Fiction', 'TV Movie', 'Thriller', 'War', 'Western')
                     THEN 'unknown_genre' END
            WHEN regexp_full_match(item, '[0-9. -]+') THEN 'numeric'
            WHEN regexp_matches(lower(item), '\.(jpg|jpeg|png|webp)') THEN 'image'
            WHEN item ILIKE 'http%' OR item ILIKE 'www.%' THEN 'link'
            WHEN length(item) = 1 THEN 'too_short'
       END AS reason
FROM pieces
LEFT JOIN film_ids USING (id)
WHERE item <> ''
