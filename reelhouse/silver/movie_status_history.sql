WITH per_load AS (
    SELECT id_filme, ingestion_datetime, min(status_filme) AS status_filme
    FROM catalogue_entries
    JOIN translate_status USING (status)
    WHERE id_filme IS NOT NULL AND status_filme <> 'Não Informado'
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY id_filme ORDER BY ingestion_datetime)
              - row_number() OVER (PARTITION BY id_filme, status_filme ORDER BY ingestion_datetime) AS island
    FROM per_load
), periods AS (
    SELECT id_filme, status_filme, island, min(ingestion_datetime) AS valid_from FROM islands GROUP BY ALL
)
SELECT id_filme, (row_number() OVER timeline)::INTEGER AS period_no, status_filme, valid_from,
       lead(valid_from) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM periods
WINDOW timeline AS (PARTITION BY id_filme ORDER BY valid_from)
