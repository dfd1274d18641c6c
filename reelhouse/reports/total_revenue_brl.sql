SELECT TRY_CAST(sum(receita_brl) AS DECIMAL(18, 2)) AS receita_total_brl FROM gold_fact_performance
