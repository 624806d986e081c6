SELECT * EXCLUDE (bar_id) FROM bars_upsert_stream
