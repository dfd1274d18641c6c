SELECT row_number() OVER (ORDER BY first_seen, tipo_pessoa, nome_pessoa) AS sk_person_id, *
FROM (
    SELECT nome_entidade AS nome_pessoa, tipo_entidade AS tipo_pessoa,
           timezone('UTC', min(ingestion_datetime))::DATE AS first_seen
    FROM name_mentions
    WHERE tipo_entidade <> 'Produtora'
    GROUP BY nome_entidade, tipo_entidade
)
