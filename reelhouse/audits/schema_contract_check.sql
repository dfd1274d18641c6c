WITH counted AS (
    SELECT column_name, count(*) FILTER (cells.text IS NULL) AS null_values,
           count(cells.text) - count(CASE column_name WHEN 'id' THEN int64 WHEN 'vote_count' THEN int32 ELSE number END)
               AS bad_values
    FROM (
        SELECT unnest(['id', 'popularity', 'vote_average', 'vote_count', 'average_rating']) AS column_name,
               unnest([id, popularity, vote_average, vote_count, average_rating]) AS text
        FROM movies_metrics
    ) cells
    LEFT JOIN number_texts USING (text)
    GROUP BY ALL
), findings(column_name, finding) AS (VALUES
    ('id', 'present'), ('popularity', 'present'), ('vote_average', 'present'), ('vote_count', 'present'),
    ('average_rating', 'present'), ('release_year', 'missing'), ('ingestion_datetime', 'present'),
    ('num_votes', 'undeclared')
)
SELECT column_name, finding,
       CASE WHEN finding = 'present' THEN coalesce(null_values, 0) END AS null_values,
       CASE WHEN finding = 'present' THEN coalesce(bad_values, 0) END AS bad_values,
       finding = 'present' AND coalesce(bad_values + if(column_name = 'id', null_values, 0), 0) = 0 AS passed
FROM findings
LEFT JOIN counted USING (column_name)
