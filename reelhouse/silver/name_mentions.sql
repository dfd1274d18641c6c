SELECT id_filme,
       array_to_string(list_transform(string_split(lower(item), ' '), lambda word: upper(word[1]) || word[2:]), ' ')
           AS nome_entidade,
       CASE column_name WHEN 'cast_names' THEN 'Ator' WHEN 'directors' THEN 'Diretor'
                        WHEN 'writers' THEN 'Roteirista' ELSE 'Produtora' END AS tipo_entidade,
       ingestion_datetime
FROM list_items
WHERE column_name <> 'genres' AND reason IS NULL
