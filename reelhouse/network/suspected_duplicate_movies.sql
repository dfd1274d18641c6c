-- Two titles are one edit apart if the shorter is the longer without a character, or both agree without one.
WITH films AS (
    SELECT id_filme, data_lancamento, lower(titulo) AS title FROM catalogue_films
)
SELECT a.id_filme AS id_a, b.id_filme AS id_b, a.data_lancamento, (a.title <> b.title)::INTEGER AS edits
FROM films a
JOIN films b ON a.data_lancamento = b.data_lancamento AND a.id_filme < b.id_filme
WHERE list_bool_or(list_transform(
    generate_series(1, greatest(length(a.title), length(b.title))),
    lambda n: left(a.title, n - 1) = left(b.title, n - 1)
              AND (substr(a.title, n + 1) IN (substr(b.title, n), substr(b.title, n + 1))
                   OR substr(a.title, n) = substr(b.title, n + 1))
))
