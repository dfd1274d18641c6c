SELECT * EXCLUDE (ingestion_datetime) FROM silver_reviews
