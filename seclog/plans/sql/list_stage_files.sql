SELECT filename, strlen(content) AS size_bytes, date_trunc('second', modified_ts) AS modified_ts
FROM stage_files WHERE content <> ''
