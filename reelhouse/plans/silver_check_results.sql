-- The rows that a Silver run logs, without the time of the check.
WITH keys(table_name, check_name, value) AS (
    SELECT 'tb_cotacao_dolar', 'unicidade_data_cotacao', data_cotacao::VARCHAR FROM silver_dollar_rates
    UNION ALL SELECT 'tb_info_filmes', 'unicidade_id_filme', id_filme::VARCHAR FROM silver_movie_info
    UNION ALL SELECT 'tb_financeiro_filmes', 'unicidade_id_filme', id_filme::VARCHAR FROM silver_financials
    UNION ALL SELECT 'tb_metricas_engajamento', 'unicidade_id_filme', id_filme::VARCHAR FROM silver_engagement
), outcomes(table_name, check_name, holds) AS (
    SELECT table_name, check_name, row_number() OVER (PARTITION BY table_name, value) <> 2 FROM keys
    UNION ALL SELECT 'tb_cotacao_dolar', 'cotacao_compra_positiva', cotacao_compra > 0 FROM silver_dollar_rates
    UNION ALL SELECT 'tb_info_filmes', 'titulo_obrigatorio', titulo IS NOT NULL FROM silver_movie_info
    UNION ALL SELECT 'tb_financeiro_filmes', 'lucro_consistente', lucro_usd = receita_usd - orcamento_usd
              FROM silver_financials
    UNION ALL SELECT 'tb_metricas_engajamento', 'faixa_nota_tmdb', nota_media_tmdb BETWEEN 0 AND 10
              FROM silver_engagement
    UNION ALL SELECT 'tb_avaliacoes_usuarios', 'faixa_nota_usuario', nota_usuario BETWEEN 0 AND 10 FROM silver_reviews
    UNION ALL SELECT 'tb_avaliacoes_usuarios', 'comentario_preenchido', comentario_usuario IS NOT NULL
              FROM silver_reviews
    UNION ALL SELECT 'tb_generos', 'genero_canonico_preenchido', nome_genero IS NOT NULL FROM silver_genres
    UNION ALL SELECT 'tb_pessoas_empresas', 'nome_entidade_obrigatorio', nome_entidade IS NOT NULL
              FROM silver_people_companies
)
SELECT 'silver.' || table_name AS table_name, check_name, count(*) AS total_records,
       count(*) FILTER (NOT holds) AS failed_records, failed_records = 0 AS passed
FROM outcomes
GROUP BY outcomes.table_name, check_name
