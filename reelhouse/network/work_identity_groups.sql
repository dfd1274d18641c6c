WITH RECURSIVE keys AS (
    SELECT DISTINCT id_filme, universal_key FROM catalogue_entries WHERE id_filme IS NOT NULL
), labels(id_filme, group_id) USING KEY (id_filme) AS (
    SELECT DISTINCT id_filme, id_filme FROM keys
    UNION ALL
    SELECT keys.id_filme, min(offer)
    FROM (SELECT universal_key, min(group_id) AS offer FROM labels JOIN keys USING (id_filme) GROUP BY universal_key)
    JOIN keys USING (universal_key)
    JOIN recurring.labels held ON held.id_filme = keys.id_filme AND offer < held.group_id
    GROUP BY keys.id_filme
)
SELECT id_filme, group_id, group_size, group_keys
FROM labels
JOIN (
    SELECT group_id, count(DISTINCT id_filme) AS group_size, count(DISTINCT universal_key) AS group_keys
    FROM labels
    JOIN keys USING (id_filme)
    GROUP BY group_id
) USING (group_id)
