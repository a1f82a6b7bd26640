SELECT filename, if(count(ingest_ts) > 0, 'loaded', 'no_rows') AS state,
       count(ingest_ts) AS rows_loaded, max(ingest_ts) AS last_ingest_ts,
       coalesce(modified_ts > max(ingest_ts), false) AS changed_since_load
FROM stage_files LEFT JOIN landed_events USING (filename)
WHERE content <> '' GROUP BY filename, modified_ts
