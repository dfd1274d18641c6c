SELECT id_filme, nome_entidade, tipo_entidade, ingestion_datetime AS last_seen,
       max(ingestion_datetime) OVER (PARTITION BY id_filme, tipo_entidade) AS newest_delivery
FROM silver_people_companies
WHERE id_filme IS NOT NULL
QUALIFY last_seen < newest_delivery
