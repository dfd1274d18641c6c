SELECT * EXCLUDE (raw_id) FROM stream_financials_upsert
