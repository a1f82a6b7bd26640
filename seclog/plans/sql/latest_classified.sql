WITH unlabelled AS (FROM event_history), {{classified}}
SELECT event_ts, sourcetype, host, http_status, uri, event, top_label FROM classified
ORDER BY event_ts DESC, sourcetype, host, http_status, uri, event, action, severity LIMIT 50
