SELECT today.load_day,
       (row_number() OVER (PARTITION BY today.load_day
                           ORDER BY today.popularidade - before.popularidade DESC, today.id_filme))::INTEGER AS place,
       today.id_filme, titulo, today.popularidade, today.popularidade - before.popularidade AS gain
FROM popularity_daily_series today
JOIN catalogue_films USING (id_filme)
JOIN popularity_daily_series before ON before.id_filme = today.id_filme AND before.load_day = today.load_day - 1
WHERE gain > 0
QUALIFY place <= 10
