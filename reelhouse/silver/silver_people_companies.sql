SELECT id_filme, nome_entidade, tipo_entidade, max(ingestion_datetime) AS ingestion_datetime
FROM name_mentions
GROUP BY ALL
