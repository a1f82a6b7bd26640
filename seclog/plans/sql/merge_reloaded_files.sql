SELECT filename, row_number, ingest_ts, raw FROM landed_events
QUALIFY ingest_ts = max(ingest_ts) OVER (PARTITION BY filename)
