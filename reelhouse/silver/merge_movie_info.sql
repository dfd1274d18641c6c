WITH survivors AS (
    SELECT * FROM catalogue_entries
    QUALIFY row_number() OVER (
        PARTITION BY work_key
        ORDER BY ingestion_datetime DESC, id NULLS FIRST, tconst NULLS FIRST, title NULLS FIRST,
                 original_title NULLS FIRST, release_date NULLS FIRST, runtime NULLS FIRST,
                 original_language NULLS FIRST, status NULLS FIRST, overview NULLS FIRST, tagline NULLS FIRST) = 1
)
SELECT work_key, id_filme,
       CASE WHEN upper(trim(title, ' ')) NOT IN (FROM placeholders) THEN trim(title, ' ') END AS titulo,
       CASE WHEN upper(trim(original_title, ' ')) NOT IN (FROM placeholders) THEN trim(original_title, ' ')
       END AS titulo_original,
       data_lancamento, ano_lancamento,
       CASE WHEN regexp_full_match(runtime, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*') THEN
           TRY_CAST(regexp_extract(runtime, '-') || '0' || regexp_extract(split_part(runtime, '.', 1), '\d+')
                    AS INTEGER)
       END AS duracao_minutos,
       CASE WHEN upper(trim(original_language, ' ')) NOT IN (FROM placeholders) THEN trim(original_language, ' ')
       END AS idioma_original,
       status_filme, sinopse,
       CASE WHEN upper(trim(tagline, ' ')) NOT IN (FROM placeholders) THEN trim(tagline, ' ') END AS frase_divulgacao,
       ingestion_datetime
FROM survivors s
LEFT JOIN parse_release_dates USING (release_date)
JOIN translate_status t ON s.status IS NOT DISTINCT FROM t.status
