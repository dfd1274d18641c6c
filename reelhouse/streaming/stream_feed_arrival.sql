WITH figures AS (
    SELECT DISTINCT id_filme, ingestion_datetime FROM delivered_figures
)
SELECT i.id_filme, info_at, min(ingestion_datetime) AS financials_at, count(ingestion_datetime) AS matched_loads
FROM (SELECT DISTINCT id_filme, ingestion_datetime AS info_at FROM catalogue_entries WHERE id_filme IS NOT NULL) i
LEFT JOIN figures f ON f.id_filme = i.id_filme AND ingestion_datetime BETWEEN info_at AND info_at + INTERVAL 24 HOUR
GROUP BY ALL
