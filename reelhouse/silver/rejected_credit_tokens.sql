SELECT column_name, item, reason, count(*) AS occurrences FROM list_items WHERE reason IS NOT NULL GROUP BY ALL
