-- The films released up to the reporting date, each with the latest such release.
SELECT *, max(data_lancamento) OVER () AS period_end
FROM film_figures
WHERE status_filme = 'Lançado' AND data_lancamento <= DATE '2026-04-01'
