SELECT DISTINCT ON (canonical_id)
       canonical_id, id_filme AS source_id, orcamento_usd, receita_usd, lucro_usd, id_filme <> canonical_id AS recovered
FROM movie_id_crosswalk
LEFT JOIN silver_financials USING (id_filme)
WHERE canonical_id IS NOT NULL
ORDER BY canonical_id, receita_usd DESC NULLS LAST, orcamento_usd DESC NULLS LAST, recovered, id_filme
