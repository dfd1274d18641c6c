WITH formats(no, name, shape) AS (VALUES
    (1, 'yyyy-MM-dd', '9999-99-99'), (2, 'yyyy/MM/dd', '9999/99/99'),
    (3, 'dd/MM/yyyy', '99/99/9999'), (4, 'MM/dd/yyyy', '99/99/9999'),
    (5, 'dd-MM-yyyy', '99-99-9999'), (6, 'MM-dd-yyyy', '99-99-9999')
), texts AS (
    SELECT release_date, count(*) AS row_count FROM movies_info WHERE release_date IS NOT NULL GROUP BY ALL
), fits AS (
    SELECT release_date, no, name,
           TRY_CAST(concat_ws('-', substr(release_date, instr(name, 'yyyy'), 4),
                              substr(release_date, instr(name, 'MM'), 2),
                              substr(release_date, instr(name, 'dd'), 2)) AS DATE) AS day
    FROM texts
    JOIN formats ON regexp_replace(release_date, '\d', '9', 'g') = shape
    WHERE year(day) > 0
)
SELECT release_date, arg_min(day, no) AS data_lancamento, year(arg_min(day, no))::INTEGER AS ano_lancamento,
       arg_min(name, no) AS matched_format, count(DISTINCT day) > 1 AS ambiguous, row_count
FROM texts
LEFT JOIN fits USING (release_date)
GROUP BY release_date, row_count
