SELECT id_filme, count(DISTINCT receita_usd) AS distinct_amounts, min(receita_usd) AS lowest_usd,
       max(receita_usd) AS highest_usd,
       first(receita_usd ORDER BY ingestion_datetime DESC, receita_usd DESC) AS newest_usd,
       (highest_usd - newest_usd)::DECIMAL(18, 2) AS overstated_usd
FROM delivered_figures
WHERE id_filme IS NOT NULL AND receita_usd IS NOT NULL
GROUP BY id_filme
HAVING distinct_amounts > 1
