WITH chosen AS (
    SELECT TRY_CAST(regexp_extract(trim(data_hora_cotacao, ' '), '^(\d{4}-\d\d-\d\d)($|[ T])', 1) AS DATE) AS day,
           TRY_CAST(cotacao_compra::VARCHAR AS DECIMAL(18, 4)) AS rate, ingestion_datetime
    FROM dollar_quotes
    WHERE year(day) > 0
    QUALIFY row_number() OVER (
        PARTITION BY day ORDER BY data_hora_cotacao DESC, ingestion_datetime DESC, cotacao_compra DESC) = 1
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM chosen
)
SELECT day AS data_cotacao,
       last_value(rate IGNORE NULLS) OVER (ORDER BY day) AS cotacao_compra,
       last_value(ingestion_datetime IGNORE NULLS) OVER (ORDER BY day) AS ingestion_datetime
FROM calendar
LEFT JOIN chosen USING (day)
