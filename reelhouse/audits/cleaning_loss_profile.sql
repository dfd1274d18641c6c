WITH cells(table_name, column_name, raw_text, lost) AS (
    SELECT 'movies_info', unnest(['release_date', 'runtime', 'status']), unnest([release_date, runtime, status]),
           unnest([data_lancamento IS NULL,
                   NOT regexp_full_match(runtime, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
                       OR TRY_CAST(trunc(TRY_CAST(runtime AS DOUBLE)) AS INTEGER) IS NULL,
                   status_filme = 'Não Informado'])
    FROM movies_info
    LEFT JOIN parse_release_dates USING (release_date)
    LEFT JOIN translate_status USING (status)
    UNION ALL
    SELECT 'movies_financials', unnest(['budget', 'revenue']), unnest([budget, revenue]),
           unnest([orcamento_usd, receita_usd]) IS NULL
    FROM delivered_figures
    UNION ALL
    SELECT 'movies_metrics', unnest(['popularity', 'vote_average', 'vote_count', 'average_rating', 'num_votes']),
           unnest([popularity, vote_average, vote_count, average_rating, num_votes]),
           unnest([popularidade, nota_media_tmdb, qtd_votos_tmdb, nota_media_imdb, qtd_votos_imdb]) IS NULL
    FROM audience_readings
    UNION ALL
    SELECT 'movies_reviews', 'nota', nota, (number BETWEEN 0 AND 10) IS NOT TRUE
    FROM movies_reviews
    LEFT JOIN number_texts ON text = nota
), texts AS (
    SELECT table_name, column_name, trim(raw_text, ' ') AS text, lost, count(*) AS occurrences
    FROM cells
    WHERE upper(trim(raw_text, ' ')) NOT IN (FROM placeholders)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(occurrences)::BIGINT AS delivered_values,
       sum(if(lost, occurrences, 0))::BIGINT AS lost_values,
       first(text ORDER BY occurrences DESC, text) FILTER (lost) AS commonest_lost_text
FROM texts
GROUP BY ALL
