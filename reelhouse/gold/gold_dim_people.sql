SELECT row_number() OVER (ORDER BY tipo_entidade, nome_entidade) AS sk_person_id, nome_entidade AS nome_pessoa,
       tipo_entidade AS tipo_pessoa, max(ingestion_datetime) AS ingestion_datetime
FROM silver_people_companies
WHERE tipo_entidade <> 'Produtora'
GROUP BY tipo_entidade, nome_entidade
