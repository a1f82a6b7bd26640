SELECT date_trunc('hour', event_ts) AS hr, http_status, count(*) AS cnt
FROM event_history WHERE http_status IN (401, 403, 429) GROUP BY ALL
