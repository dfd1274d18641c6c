-- Every text of the numeric raw columns with what it reads as: as it stands, with a decimal comma, as an integer.
WITH texts AS (
    SELECT unnest([id, popularity, vote_average, vote_count, average_rating, num_votes]) AS text FROM movies_metrics
    UNION
    SELECT nota FROM movies_reviews
), stripped AS (
    SELECT text, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare FROM texts
)
SELECT text,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(replace(bare, ',', '.') AS DOUBLE) END AS lenient,
       CASE WHEN NOT contains(bare, ',') THEN lenient END AS number,
       CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT) END AS int64,
       TRY_CAST(int64 AS INTEGER) AS int32
FROM stripped
