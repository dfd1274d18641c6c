WITH bodies AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(json_text) THEN json_text END AS body FROM rate_responses
), items AS (
    SELECT response_id, fetched_at, unnest(json_extract(body, '$.value[*]')) AS item
    FROM bodies
    WHERE json_type(body, '$."@odata.context"') = 'VARCHAR' AND json_type(body, '$.value') = 'ARRAY'
)
SELECT TRY_CAST(item ->> 'cotacaoCompra' AS DOUBLE) AS cotacao_compra,
       item ->> 'dataHoraCotacao' AS data_hora_cotacao,
       fetched_at AS ingestion_datetime
FROM items
QUALIFY bool_and(coalesce(
    regexp_full_match(item ->> 'cotacaoCompra', '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
        AND json_type(item, '$.dataHoraCotacao') = 'VARCHAR',
    false
)) OVER (PARTITION BY response_id)
