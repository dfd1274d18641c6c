SELECT * EXCLUDE (raw_id) FROM stream_engagement_upsert
