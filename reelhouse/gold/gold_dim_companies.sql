SELECT row_number() OVER (ORDER BY nome_entidade) AS sk_company_id, nome_entidade AS nome_produtora,
       max(ingestion_datetime) AS ingestion_datetime
FROM silver_people_companies
WHERE tipo_entidade = 'Produtora'
GROUP BY nome_entidade
