SELECT id_filme, item AS nome_genero, max(ingestion_datetime) AS ingestion_datetime
FROM list_items
WHERE column_name = 'genres' AND reason IS NULL
GROUP BY ALL
