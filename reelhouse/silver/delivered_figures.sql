-- Every delivered pair of figures with its film id and its amounts in dollars.
WITH texts AS (
    SELECT DISTINCT unnest([budget, revenue]) AS text FROM movies_financials
), pieces AS (
    SELECT text, replace(regexp_replace(upper(text), '[$[:space:]]|USD', '', 'g'), ',', '') AS bare,
           regexp_extract(bare, '^\d*') AS whole, regexp_extract(bare, '\.(\d*)', 1) || repeat('0', 12) AS fraction,
           3 * instr('KMB', bare[-1]) + 2 AS kept_digits
    FROM texts
    WHERE regexp_full_match(bare, '(\d+\.?\d*|\.\d+)[KMB]?') AND regexp_matches(bare, '[1-9]')
), amounts AS (
    SELECT text,
           TRY_CAST((TRY_CAST(whole || fraction[:kept_digits] AS DECIMAL(30, 0))
                     + (fraction[kept_digits + 1] >= '5')::INTEGER) * 0.01 AS DECIMAL(18, 2)) AS usd
    FROM pieces
)
SELECT f.*, id_filme, b.usd AS orcamento_usd, r.usd AS receita_usd
FROM movies_financials f
LEFT JOIN film_ids USING (id)
LEFT JOIN amounts b ON b.text = budget
LEFT JOIN amounts r ON r.text = revenue
