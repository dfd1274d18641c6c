SELECT status,
       CASE regexp_replace(replace(upper(trim(status, ' ')), '-', ' '), '[[:space:]]+', ' ', 'g')
           WHEN 'RELEASED' THEN 'Lançado'
           WHEN 'POST PRODUCTION' THEN 'Pós-Produção'
           WHEN 'IN PRODUCTION' THEN 'Em Produção'
           WHEN 'PLANNED' THEN 'Planejado'
           WHEN 'RUMORED' THEN 'Rumores'
           WHEN 'CANCELED' THEN 'Cancelado'
           ELSE 'Não Informado'
       END AS status_filme,
       count(*) AS row_count
FROM movies_info
GROUP BY status
