-- Every raw id with its film id.
SELECT id,
       CASE WHEN regexp_full_match(id, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
            THEN TRY_CAST(regexp_extract(id, '-') || '0' || regexp_extract(split_part(id, '.', 1), '\d+') AS BIGINT)
       END AS id_filme
FROM (SELECT DISTINCT field_values[1] AS id FROM raw_rows)
