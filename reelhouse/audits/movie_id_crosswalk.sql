WITH ids AS (
    SELECT id_filme, first(work_key ORDER BY ingestion_datetime DESC, work_key) AS work_key,
           id_filme IN (SELECT id_filme FROM catalogue_films) AS kept
    FROM catalogue_entries
    WHERE id_filme IS NOT NULL
    GROUP BY id_filme
)
SELECT ids.id_filme, if(kept, ids.id_filme, works.id_filme) AS canonical_id, kept
FROM ids
JOIN merge_movie_info works USING (work_key)
