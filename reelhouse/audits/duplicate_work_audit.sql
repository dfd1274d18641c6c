SELECT universal_key AS tconst, count(DISTINCT e.id_filme) AS id_count, id_count - 1 AS redundant_ids,
       count(*) AS row_count, kept.id_filme AS kept_id, titulo
FROM catalogue_entries e
JOIN merge_movie_info kept ON kept.work_key = universal_key
GROUP BY universal_key, kept_id, titulo
HAVING id_count > 1
