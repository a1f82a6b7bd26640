SELECT filename, row_number, raw FROM landed_events
ORDER BY ingest_ts DESC, filename, row_number LIMIT 5
