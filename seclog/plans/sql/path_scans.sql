SELECT src_ip, date_trunc('hour', event_ts) AS hr,
       count(DISTINCT regexp_extract(uri, '^[^?]*')) AS missed_paths, count(uri) AS misses
FROM event_history WHERE http_status IN (403, 404) AND src_ip IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL HAVING missed_paths >= 10
