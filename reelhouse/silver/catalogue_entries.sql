-- Every raw catalogue row with its keys and its repaired synopsis.
SELECT m.*, id_filme,
       CASE WHEN upper(trim(tconst, ' ')) NOT IN (FROM placeholders) THEN trim(tconst, ' ') END AS universal_key,
       CASE WHEN upper(trim(tconst, ' ')) NOT IN (FROM placeholders) THEN trim(tconst, ' ') ELSE id END AS work_key,
       CASE WHEN upper(trim(overview, ' ')) NOT IN (FROM placeholders) THEN
           trim(overview, ' ')
               .regexp_replace('["\\[:space:]]+\d+(\.\d+)?$', '')
               .regexp_replace('["\\]{2,}', '"', 'g')
               .replace('\', '')
               .regexp_replace('^["[:space:]]+|["[:space:]]+$', '', 'g')
               .nullif('')
       END AS sinopse
FROM movies_info m
LEFT JOIN film_ids USING (id)
