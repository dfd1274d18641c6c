-- This dialect only composes, so the syllables of Hangul are taken apart by their arithmetic.
WITH spellings AS (
    SELECT tipo_entidade, nome_entidade,
           array_to_string(list_transform(
               list_transform(regexp_extract_all(lower(strip_accents(nome_entidade)), '[\pL0-9]'),
                              lambda letter: unicode(letter) - 44032),
               lambda n: if(n BETWEEN 0 AND 11171,
                            chr(4352 + n // 588) || chr(4449 + n % 588 // 28) || if(n % 28 > 0, chr(4519 + n % 28), ''),
                            chr(44032 + n))
           ), '') AS match_key,
           count(id_filme) AS films
    FROM silver_people_companies
    GROUP BY tipo_entidade, nome_entidade
)
SELECT *, first_value(nome_entidade) OVER (variants ORDER BY films DESC, nome_entidade) AS preferred_name
FROM spellings
WHERE match_key <> ''
WINDOW variants AS (PARTITION BY tipo_entidade, match_key)
QUALIFY count(*) OVER variants > 1
