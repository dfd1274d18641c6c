SELECT id, popularity, vote_average, vote_count, average_rating, num_votes, ingestion_datetime, reason
FROM audience_readings
WHERE reason IS NOT NULL
