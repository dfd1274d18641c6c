SELECT id, budget, revenue, orcamento_usd, receita_usd FROM delivered_figures
