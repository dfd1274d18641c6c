WITH figures AS (
    SELECT DISTINCT ON (id_filme) * FROM silver_financials
    ORDER BY id_filme, receita_usd DESC NULLS LAST, orcamento_usd DESC NULLS LAST
)
SELECT canonical_id, count(*) AS discarded_ids,
       coalesce(sum(removed.orcamento_usd), 0)::DECIMAL(28, 2) AS removed_budget_usd,
       coalesce(sum(removed.receita_usd), 0)::DECIMAL(28, 2) AS removed_revenue_usd,
       own.receita_usd AS kept_revenue_usd, own.receita_usd IS NULL AND removed_revenue_usd > 0 AS revenue_lost
FROM movie_id_crosswalk x
LEFT JOIN figures removed USING (id_filme)
LEFT JOIN figures own ON own.id_filme = canonical_id
WHERE x.id_filme <> canonical_id
GROUP BY canonical_id, own.receita_usd
