WITH days AS (
    SELECT id_filme, timezone('UTC', ingestion_datetime)::DATE AS day,
           first(popularidade ORDER BY ingestion_datetime DESC, popularidade DESC) AS popularidade
    FROM audience_readings
    WHERE id_filme IS NOT NULL AND popularidade IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT id_filme, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_day
    FROM days
    GROUP BY id_filme
)
SELECT calendar.*, popularidade, day < load_day AS carried
FROM calendar
ASOF JOIN days ON days.id_filme = calendar.id_filme AND load_day >= day
